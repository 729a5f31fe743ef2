"""Customers who seem to be stored under several codes.

Two customers are linked by codes that are the same integer or by names that
differ in one character at most.  Names are never compared in pairs: a name
without its i-th character is a key, and names that share such a key differ in
that character only, so it is enough to link each of them to the first one.
A name that equals another one without some character is linked to it.  As
only different names take part, a common name counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.functions import integer_text
from kasaflow.operators.groups import connected_groups
from kasaflow.operators.keys import lookup_join


def plain_name(c: str) -> Column:
    """A name in lower case, all kinds of i as one, and white space only as single spaces inside."""
    one_i = F.lower(F.translate(c, "Iİı", "iii"))
    return F.trim(F.regexp_replace(one_i, r"(?U)\s+", " "))


def _linked_to_first(rows: DataFrame, keys: list[str], node: str) -> DataFrame:
    """Links every node of a group of equal ``keys`` to its lowest one; keys are spread by their group's size."""
    firsts = rows.groupBy(*keys).agg(F.min(node).alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    if len(keys) > 1:
        return rows.join(firsts, keys).select(F.col(node).alias("a"), "b")
    return lookup_join(rows, firsts.withColumnRenamed(keys[0], "_key"), keys[0], "_key", salt_columns=[node]).select(
        F.col(node).alias("a"), "b")


def _hashes(*parts: Column) -> Column:
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"))


def name_links(names: DataFrame) -> DataFrame:
    """Links between different names (``name``, ``node``) that one character turns into each other."""
    shorter = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    cut = names.select("node", F.explode(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("place"), _hashes(shorter(i)).alias("key")))).alias("c")).select("node", "c.place", "c.key.*")
    replaced = _linked_to_first(cut, ["h1", "h2", "place"], "node")
    whole = names.select(F.col("node").alias("b"), _hashes(F.col("name")).alias("key")).select("b", "key.*")
    return replaced.unionByName(cut.join(whole, ["h1", "h2"]).select(F.col("node").alias("a"), "b"))


def client_duplicates(clients: DataFrame) -> DataFrame:
    """Every customer in a group of two or more, with the group's least code and its size.

    ``clients`` is the normalised table.  An empty name links nobody.
    """
    named = clients.select("client_id", plain_name("client_name").alias("name")).where("name != ''")
    names = named.groupBy("name").agg(F.min("client_id").alias("node"))
    coded = clients.select("client_id", integer_text("client_code").alias("code")).where("code IS NOT NULL")
    links = (_linked_to_first(named, ["name"], "client_id").unionByName(_linked_to_first(coded, ["code"], "client_id"))
             .unionByName(name_links(names)))
    roots = connected_groups(links)
    grouped = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    members = (clients.select("client_id", "client_code", "client_name")
               .join(grouped.withColumnRenamed("node", "client_id"), "client_id"))
    groups = members.groupBy(F.col("root").alias("_root")).agg(
        F.min("client_code").alias("group_code"), F.count(F.lit(1)).alias("group_size"))
    return lookup_join(members, groups, "root", "_root", salt_columns=["client_id"]).select(
        "client_code", "client_name", "group_code", "group_size")
