"""Reject documents whose statistics are outliers for their language and source.

A document becomes a short vector of transformed statistics. For each language
and source, the minimum covariance determinant gives a centre and a covariance
that outliers cannot pull: start from medians, then repeatedly keep the share of
documents closest to the current estimate and estimate again from those alone.
Documents far from the centre, by Mahalanobis distance, are rejected.

Everything is a DataFrame expression. Each group's covariance is factorised once,
in the table of estimates, and groups are only ever aggregated, so a
source with a third of all rows needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import SPACE, saved

#: Statistics in the vector, each with the least standard deviation it is given.
#: The floor keeps a statistic that is constant among ordinary documents (say, no
#: symbols at all) from turning one stray character into an outlier. All floors are
#: small enough for each statistic to reject a document alone.
STATISTICS = {
    "length": 0.5,
    "word_length": 0.5,
    "symbols": 0.05,
    "repeats": 0.1,
    "same_lines": 0.12,
}
#: Median of the chi-square distribution with five degrees of freedom.
CHI2_MEDIAN = 4.3515
#: Its 99.9 % quantile: of ordinary documents, about one in a thousand lies farther out.
CHI2_999 = 20.515


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more: windows are hashed and sorted, equal neighbours are repeats,
    and the positions of the repeats are measured as a union of intervals.
    Null texts have no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, f"^{SPACE}+", "")) > 0)
    base = docs.select(
        F.col(id_col).alias("doc"),
        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(keep)],
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        words.alias("words"),
        lines.alias("lines"),
    )
    windows = F.when(
        F.size("words") > 2,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    hashed = base.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    ).drop("words", "lines")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn(
        "ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ).drop("windows")

    def repeated(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)
        )

    starts = ordered.withColumn("starts", F.sort_array(F.transform(F.filter("ordered", repeated), lambda x: x["i"]))).drop("ordered")
    gaps = F.transform("starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - p, F.lit(3))))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "same_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
    }


def _distance(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance to the estimate of the row's ``group``."""
    parts = []
    for i in range(len(STATISTICS)):
        terms = [F.col(f"w_{i}_{j}") * (F.col(x) - F.col(f"m_{j}")) for j, x in enumerate(STATISTICS) if j <= i]
        parts.append(F.pow(sum(terms[1:], terms[0]), 2))
    extra = [c for c in estimates.columns if c != "group"]
    return rows.join(estimates, "group", how).withColumn("d2", sum(parts[1:], parts[0])).drop(*extra)


def _whitened(estimates: DataFrame) -> DataFrame:
    """Turn each group's covariance c_ij (i >= j) into w_ij, which maps offsets to uncorrelated unit ones.

    w is the inverse of the Cholesky factor l, both by their textbook recurrences.
    """
    n, rows = len(STATISTICS), estimates
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            rows = rows.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    rows = saved(rows)
    for j in range(n):
        rows = rows.withColumn(f"w_{j}_{j}", 1 / F.col(f"l_{j}_{j}"))
        for i in range(j + 1, n):
            rest = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            rows = rows.withColumn(f"w_{i}_{j}", -rest / F.col(f"l_{i}_{i}"))
    return saved(rows.select("group", *[c for c in rows.columns if c[:2] in ("m_", "w_")]))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group, with the floors added to the diagonal."""
    aggs = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(STATISTICS)]
    for i, (a, floor) in enumerate(STATISTICS.items()):
        for j, b in enumerate(list(STATISTICS)[: i + 1]):
            spread = F.coalesce(F.covar_pop(a, b), F.lit(0.0))
            aggs.append((spread + (floor**2 if i == j else 0.0)).alias(f"c_{i}_{j}"))
    return _whitened(rows.groupBy("group").agg(*aggs))


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``group`` of the vectors in ``rows``: centre m_i, whitening w_ij."""
    medians = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(STATISTICS)])
    off = [F.abs(F.col(x) - F.col(f"m_{i}")).alias(f"o_{i}") for i, x in enumerate(STATISTICS)]
    spreads = rows.join(medians, "group").select("group", *off).groupBy("group")
    spreads = spreads.agg(*[F.percentile_approx(f"o_{i}", 0.5).alias(f"s_{i}") for i in range(len(STATISTICS))])
    diagonal = {
        f"w_{i}_{j}": 1 / F.sqrt(F.pow(1.4826 * F.col(f"s_{i}"), 2) + floor**2) if i == j else F.lit(0.0)
        for i, floor in enumerate(STATISTICS.values())
        for j in range(i + 1)
    }
    current = saved(medians.join(spreads, "group").withColumns(diagonal).drop(*[f"s_{i}" for i in range(len(STATISTICS))]))
    for _ in range(steps):
        near = _distance(rows, current)
        cut = near.groupBy("group").agg(F.percentile_approx("d2", share).alias("cut"))
        current = _estimate(near.join(cut, "group").where("d2 <= cut"))
    middle = _distance(rows, current).groupBy("group").agg(F.percentile_approx("d2", 0.5).alias("mid"))
    shrink = F.sqrt(F.least(CHI2_MEDIAN / F.col("mid"), F.lit(1.0)))
    wider = {c: F.col(c) * shrink for c in current.columns if c.startswith("w_")}
    return saved(current.join(middle, "group").withColumns(wider).drop("mid"))


def _groups(sound: DataFrame, min_rows: int) -> tuple[DataFrame, DataFrame]:
    """(own, group) by which each language and source is judged, and (own, group) for all groups whose estimates it is part of."""
    own = saved(sound.groupBy("own", "wide", "source").agg(F.count("*").alias("n")))
    small = own.where(F.col("n") < min_rows).groupBy("wide").agg(F.sum("n").alias("small_n"))
    sources = own.groupBy("source").agg(F.sum("n").alias("source_n"))
    sizes = own.join(small, "wide", "left").join(sources, "source").crossJoin(own.agg(F.sum("n").alias("all_n")))
    of_source, of_all = F.concat(F.lit("source "), "source"), F.lit("all")
    near = F.when(F.col("n") >= min_rows, F.col("own")).when(F.col("small_n") >= min_rows, F.concat(F.lit("other "), "wide"))
    far = F.when(F.col("source_n") >= min_rows, of_source).when(F.col("all_n") >= min_rows, of_all)
    table = saved(sizes.select("own", near.alias("near"), F.coalesce(near, far).alias("group"), F.array(of_source, of_all).alias("wider")))
    needed = table.where("near is null and group is not null").select("group").distinct()
    references = table.where("near is not null").select("own", F.col("near").alias("group")).unionByName(
        table.select("own", F.explode("wider").alias("group")).join(needed, "group").select("own", "group")
    )
    return table.where("group is not null").select("own", "group"), saved(references)


def judge_documents(
    docs: DataFrame,
    cutoff: float = CHI2_999,
    min_rows: int = 50,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated windows. Estimates come
    from the other documents. A language and source with under ``min_rows`` of
    them is judged together with the language's other small sources; if those
    are still too few, against its whole source, and else against all documents.
    Only a table with under ``min_rows`` of them in all has nothing to compare
    with, and they stay.
    ``cutoff`` is a squared distance, by default a chi-square quantile. Null languages and sources form groups of
    their own. An empty table gives no rows.
    """
    stats = text_statistics(docs, id_col, text_col, (lang_col, source_col))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = saved(stats.withColumns({"base_failed": failed, "own": F.to_json(F.struct("by_0", "by_1")), "wide": F.to_json(F.struct("by_0")), "source": F.to_json(F.struct("by_1"))}))

    sound = stats.where("not base_failed")
    groups, references = _groups(sound, min_rows)
    rows = stats.join(groups, "own", "left").withColumns(_vector())
    estimates = robust_estimates(sound.join(references, "own").withColumns(_vector()).select("group", *STATISTICS))
    judged = _distance(rows, estimates, "left")
    kept = ~F.col("base_failed") & F.coalesce(F.col("d2") <= cutoff, F.lit(True))
    return judged.select(
        F.col("doc").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.sqrt("d2").alias("distance"), kept.alias("kept"),
    )
