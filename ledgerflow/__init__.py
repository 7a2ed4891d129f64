"""ledgerflow: a Spark-native medallion ETL and analytics library for banking data.

Raw customer, account and ledger feeds land as files, are loaded into bronze tables with
lineage, cleaned and deduplicated into silver tables, and summarised into gold marts.
Every transform is a plain function from DataFrames to DataFrames, so Catalyst plans the
whole job and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
