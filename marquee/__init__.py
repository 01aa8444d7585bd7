"""Rankings and analyses of movie-rating data on Apache Spark.

Start with ``marquee.jobs`` (one function per query over a folder of tables),
``marquee.plans.reports`` (the six reports) and ``marquee.plans.suite`` (all six
in one pass, written as 24 CSV folders).
"""
