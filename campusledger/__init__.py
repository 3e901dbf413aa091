"""campusledger: a Spark-native admissions data warehouse.

Turns the raw daily exports of a university admissions office (bachelor and
master programmes) into a layered, history-keeping warehouse:

* ``sources``   - landing tables, the drop folder of CSV/XLSX exports, header maps;
* ``functions`` - column-level cleansing expressions (text, numbers, dates, names);
* ``operators`` - table-level building blocks: ordered deduplication, keyed loads,
  surrogate keys, SCD2 history, fuzzy canonicalisation, integrity audits;
* ``plans``     - the two warehouses (ODS, dimensions, facts, marts) and the daily report;
* ``streaming`` - Structured Streaming jobs for the drop folder and receipts.

Every public job takes a ``SparkSession`` and the folder holding the landing
tables and returns a lazy ``DataFrame``; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
