"""echofleet: Spark jobs for an ultrasound device fleet.

The package loads three landed CSV feeds (patients, exams, device telemetry)
into a small star schema, audits their quality, builds reporting marts,
computes rolling device features, flags anomalous readings with an isolation
forest, trains and applies follow-up classifiers, and prepares retrieval
context over a Markdown knowledge base.

Every operator is a function from DataFrames to DataFrames; the jobs in
``echofleet.plans`` and ``echofleet.streaming`` compose them with reads and
writes.
"""

__version__ = "0.1.0"
