"""clubspark: membership, booking and payment analytics for a sports club, on Spark.

The library reads the club's tables (students, tokens, payments, memberships,
cards, equipment, bookings, notifications) plus the API request log and the
payment-gateway webhook log, and answers reports, joined views, data-quality
checks and table-changing command batches as DataFrame jobs.

Layout:
    sources/    explicit schemas, table loading, request-log parsing, writers
    functions/  column expressions shared by the operators
    operators/  DataFrame-in, DataFrame-out operators (reports, views, checks, commands)
    plans/      jobs of (spark, tables_dir) that load tables and run an operator
    streaming/  Structured Streaming versions of the event-driven jobs
"""

__version__ = "0.1.0"
