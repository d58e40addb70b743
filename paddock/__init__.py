"""paddock: a motor-racing lake on Spark.

Raw feeds become bronze tables (streamed in as delivered), silver tables
(cleaned and de-duplicated per load date, with type-2 histories of drivers
and teams) and gold summaries (season performance, standings, circuit
insights).  See ``paddock.plans`` for the jobs and ``python -m paddock`` for
the command line.
"""
