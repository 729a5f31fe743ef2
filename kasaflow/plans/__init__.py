"""Whole jobs (normalise, refresh marts, ingest, daily ETL) and the ready-made
queries over a folder of tables (:mod:`kasaflow.plans.runs`)."""
