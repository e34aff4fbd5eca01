"""lotledger: lot accounting for exchange ledgers as Spark DataFrame jobs.

The package turns exchange ledger exports into EUR tax figures: it pairs
ledger legs into transactions, matches each disposal to the oldest earlier
acquisition lots (first in, first out), prices legs from saved prices, market
trades or one-minute bars, and reports cost basis, fees, realised gains and
staking income, together with audits of the results.

Every operator is a plain ``DataFrame -> DataFrame`` function that Spark plans
and runs; nothing is collected to the driver.
"""

__version__ = "0.1.0"
