"""Operators that turn raw documents, pages and chats into training data.

Each module holds one operator; :mod:`kasaflow.llm.queries` applies them to a
folder of Parquet tables.  Texts are handled inside tasks in Arrow batches;
Spark partitions, shuffles and joins everything that has to meet.
"""
