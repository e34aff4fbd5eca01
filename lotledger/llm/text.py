"""What the text operators share: the word pattern, row splits by id, and saved narrow tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.session import checkpoint_root

#: A word is a run of characters other than the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``: a stable split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Used for narrow tables (ids, sizes, hashes) taken from whole texts, so that
    later steps neither read the texts again nor depend on any one executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, seed: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, for fitting a classifier.

    The sample is the labelled ids that come first in seeded hash order, so it is
    the same on every run. It is bounded by ``rows``, which makes broadcasting it
    safe, and the texts are never shuffled. An id labelled twice takes the greater label.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("labelled_id").cast("string"), F.lit(seed)), "labelled_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("sampled_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = texts.join(F.broadcast(chosen), F.col("sampled_id") == F.col("labelled_id"))
    return joined.select(F.col("sampled_id").alias("id"), "text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (at least 0) and offset of a lightly penalised logistic regression, by Newton steps."""
    w, features = np.zeros(2), np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + np.diag([0.01, 0.01])
        w = w - np.clip(np.linalg.solve(hessian, features.T @ (p - y) + 0.01 * w), -2, 2)
    return max(float(w[0]), 0.0), float(w[1])


#: Bytes of UTF-8 text with A-Z in lower case and every ASCII character but letters and digits as a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The text's terms in order: runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_TERM_BYTES).split() if text else []
