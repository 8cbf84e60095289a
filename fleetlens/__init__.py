"""fleetlens: vehicle-rental analytics on Apache Spark.

The package loads the rental tables (branches, car classes, rate cards, fleet,
renters, reservations, agreement exports, payments, damage reports and legacy
booking sheets), checks their keys and business rules, and computes the
pricing, fleet, customer, payment and dashboard datasets as DataFrame jobs.

Layout:
    session.py  a tuned SparkSession and the shared storage folder
    cli.py      ``python -m fleetlens JOB BASE_DIR`` runs any job by name
    sources/    declared table schemas, reading tables, spreadsheet workbooks,
                legacy sheet rows, and write-once versioned storage
    functions/  reusable Column expressions (money, dates, text)
    operators/  DataFrame building blocks (versions, pricing, facts, joins,
                intervals, quantiles, constraints, graph linking)
    plans/      the jobs: each takes (spark, base_dir, ...) and returns a DataFrame
    streaming/  Structured Streaming jobs over agreement exports
"""

__version__ = "0.1.0"
