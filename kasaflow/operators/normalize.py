"""Builders of the normalised model from staging lines.

Each builder filters on raw staged values first and cleans afterwards, keeps
one repeatable row per natural key and numbers new rows densely after the
stored maximum.  Passing ``stored`` (the table as already written) turns a
build into an insert-if-absent upsert: stored rows and ids never change.
Lookups into small tables go through :func:`broadcast_if_small`; the
receipt-to-line join is a shuffle join on (receipt number, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasaflow.functions import blank_to_null, epoch_to_null, placeholder_to_null, zero_to_null
from kasaflow.operators.checks import IntegrityError, check_length, require_empty
from kasaflow.operators.keys import (
    absent_key_slot,
    assign_dense_ids,
    broadcast_if_small,
    first_per_key,
    insert_if_absent,
    known_rows,
    lookup_join,
    present_key_slot,
    stored_max,
)


def _number(new_rows: DataFrame, stored: DataFrame | None, id_col: str, order: list[str],
            columns: list[str]) -> DataFrame:
    """Numbers ``new_rows`` after the stored maximum and returns the whole table."""
    numbered = assign_dense_ids(new_rows.select(*columns), id_col, order,
                                start=stored_max(stored, id_col))
    rows = known_rows(numbered)
    numbered = numbered.select(id_col, *columns)
    if stored is not None:
        return stored.select(id_col, *columns).unionByName(numbered)
    numbered._kf_rows = rows
    return numbered


# ---------------------------------------------------------------- branches

BRANCH_COLUMNS = ["branch_nr", "branch_name", "city", "region", "latitude", "longitude"]


def branch_candidates(staging: DataFrame) -> DataFrame:
    """Distinct store tuples of lines with number, name, city and region."""
    return (staging
            .where(F.col("branchnr").isNotNull() & F.col("branch").isNotNull()
                   & F.col("city").isNotNull() & F.col("region").isNotNull())
            .select(F.col("branchnr").alias("branch_nr"), F.col("branch").alias("branch_name"),
                    "city", "region", zero_to_null("latitude").alias("latitude"),
                    zero_to_null("longitude").alias("longitude"))
            .distinct())


def with_known_coordinates(tuples: DataFrame) -> DataFrame:
    """Distinct store tuples, unknown coordinates taken from the number's other tuples."""
    same_store = Window.partitionBy("branch_nr")
    filled = [F.coalesce(F.col(c), F.min(c).over(same_store)).alias(c) for c in ("latitude", "longitude")]
    return tuples.select(*BRANCH_COLUMNS[:4], *filled).distinct()


def store_conflicts(candidates: DataFrame, stored: DataFrame | None = None,
                    fill_coordinates: bool = False) -> DataFrame:
    """Store numbers with two or more distinct tuples (stored ones included)."""
    tuples = candidates.select(*BRANCH_COLUMNS)
    if stored is not None:
        tuples = tuples.unionByName(stored.select(*BRANCH_COLUMNS)).distinct()
    if fill_coordinates:
        tuples = with_known_coordinates(tuples)
    return tuples.groupBy("branch_nr").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")


def build_branches(staging: DataFrame, stored: DataFrame | None = None,
                   fail_on_conflict: bool = True, fill_coordinates: bool = False) -> DataFrame:
    """One row per store number; fails on conflicting variants of a number.

    With ``fill_coordinates`` an unknown coordinate takes the known value of
    the same number's other lines instead of making a variant.

    With ``fail_on_conflict=False`` (for audits that must run on conflicting
    data) each number keeps its lowest tuple instead; ids are the same
    either way, since they follow the store number alone.
    """
    cand = branch_candidates(staging)
    if fill_coordinates:
        cand = with_known_coordinates(cand)
    if fail_on_conflict:
        require_empty(store_conflicts(cand, stored, fill_coordinates), "conflicting store variants")
    else:
        cand = first_per_key(cand, ["branch_nr"], [], BRANCH_COLUMNS[1:])
    new = insert_if_absent(cand, stored, ["branch_nr"])
    return _number(new, stored, "branch_id", ["branch_nr"], BRANCH_COLUMNS)


# ---------------------------------------------------------------- salesmen

def salesman_candidates(staging: DataFrame, branches: DataFrame) -> DataFrame:
    """Distinct (name, store id) of lines whose store number is stored."""
    b = broadcast_if_small(branches.select("branch_nr", "branch_id"), rows_of=branches)
    lines = staging.where(F.col("salesman").isNotNull()).select("salesman", "branchnr")
    return (lines.join(b, lines["branchnr"] == b["branch_nr"])
            .select(F.col("salesman").alias("salesman_name"), "branch_id").distinct())


def build_salesmen(staging: DataFrame, branches: DataFrame,
                   stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct salesperson name and store."""
    cols = ["salesman_name", "branch_id"]
    new = insert_if_absent(salesman_candidates(staging, branches), stored, cols, null_safe=True)
    return _number(new, stored, "salesman_id", cols, cols)


# ---------------------------------------------------------------- clients

def client_candidates(staging: DataFrame) -> DataFrame:
    """Lines with code and name; blank gender as NULL, trailing spaces cut."""
    return (staging.where(F.col("clientcode").isNotNull() & F.col("clientname").isNotNull())
            .select("id", F.col("clientcode").alias("client_code"),
                    F.col("clientname").alias("client_name"),
                    F.rtrim(blank_to_null("gender")).alias("gender")))


def gender_length_violations(staging: DataFrame) -> DataFrame:
    """Distinct (code, gender) whose gender does not fit one character."""
    cand = (staging.where(F.col("clientcode").isNotNull() & F.col("clientname").isNotNull())
            .select(F.col("clientcode").alias("client_code"), blank_to_null("gender").alias("gender")))
    return check_length(cand, "gender", 1).distinct()


def build_clients(staging: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per client code (compared as text); fails on a long gender."""
    cand = client_candidates(staging)
    require_empty(check_length(cand, "gender", 1).select("client_code", "gender"),
                  "gender longer than one character")
    chosen = first_per_key(cand, ["client_code"], ["id"], ["client_name", "gender"])
    new = insert_if_absent(chosen, stored, ["client_code"])
    return _number(new, stored, "client_id", ["client_code"],
                   ["client_code", "client_name", "gender"])


# ---------------------------------------------------------------- brands

def brand_candidates(staging: DataFrame) -> DataFrame:
    """Lines with code and name, blanks turned into NULL in both."""
    return (staging.where(F.col("brandcode").isNotNull() & F.col("brand").isNotNull())
            .select("id", blank_to_null("brandcode").alias("brand_code"),
                    blank_to_null("brand").alias("brand_name")))


def build_brands(staging: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per brand code, plus one per distinct name whose code is blank.

    Coded brands are numbered first by code, then the code-less ones by name.
    """
    cand = brand_candidates(staging)
    coded = first_per_key(cand.where(F.col("brand_code").isNotNull()), ["brand_code"], ["id"],
                          ["brand_name"])
    uncoded = cand.where(F.col("brand_code").isNull()).select("brand_code", "brand_name").distinct()
    if stored is not None:
        coded = insert_if_absent(coded, stored.where(F.col("brand_code").isNotNull()),
                                 ["brand_code"])
        uncoded = insert_if_absent(uncoded, stored.where(F.col("brand_code").isNull()),
                                   ["brand_code", "brand_name"], null_safe=True)
    new = (coded.select("brand_code", "brand_name", F.lit(0).alias("_grp"))
           .unionByName(uncoded.select("brand_code", "brand_name", F.lit(1).alias("_grp"))))
    numbered = assign_dense_ids(new, "brand_id", ["_grp", "brand_code", "brand_name"],
                                start=stored_max(stored, "brand_id"))
    numbered = numbered.select("brand_id", "brand_code", "brand_name")
    return numbered if stored is None else stored.select(*numbered.columns).unionByName(numbered)


# ---------------------------------------------------------------- categories

CATEGORY_LEVELS = ["category_name1", "category_name2", "category_name3"]


def category_candidates(staging: DataFrame) -> DataFrame:
    """Distinct cleaned paths of lines with a level 1."""
    return (staging.where(F.col("category_name1").isNotNull())
            .select(blank_to_null("category_name1").alias("category_name1"),
                    placeholder_to_null("category_name2").alias("category_name2"),
                    placeholder_to_null("category_name3").alias("category_name3"))
            .distinct())


def build_categories(staging: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct cleaned three-level path."""
    new = insert_if_absent(category_candidates(staging), stored, CATEGORY_LEVELS, null_safe=True)
    return _number(new, stored, "category_id", CATEGORY_LEVELS, CATEGORY_LEVELS)


def category_match(lines: DataFrame, categories: DataFrame):
    """Raw level 1 equal, raw levels 2 and 3 equal with NULL matching NULL.

    Staged values are not cleaned, so a raw ``''`` or ``'N/A'`` matches
    nothing.
    """
    return ((lines["category_name1"] == categories["c_name1"])
            & lines["category_name2"].eqNullSafe(categories["c_name2"])
            & lines["category_name3"].eqNullSafe(categories["c_name3"]))


def _category_lookup(categories: DataFrame) -> DataFrame:
    return broadcast_if_small(categories.select(
        "category_id", F.col("category_name1").alias("c_name1"),
        F.col("category_name2").alias("c_name2"), F.col("category_name3").alias("c_name3")),
        rows_of=categories)


# ---------------------------------------------------------------- items

ITEM_VALUES = ["item_name", "brand_id", "category_id", "price"]


def item_candidates(staging: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines with code, name and price that find their brand and category."""
    b = broadcast_if_small(brands.where(F.col("brand_code").isNotNull())
                           .select("brand_code", "brand_id"), rows_of=brands)
    c = _category_lookup(categories)
    lines = (staging.where(F.col("itemcode").isNotNull() & F.col("itemname").isNotNull()
                           & F.col("price").isNotNull())
             .select("id", "itemcode", "itemname", "price", "brandcode", *CATEGORY_LEVELS))
    joined = lines.join(b, lines["brandcode"] == b["brand_code"])
    joined = joined.join(c, category_match(joined, c))
    return joined.select("id", F.col("itemcode").alias("item_code"),
                         F.col("itemname").alias("item_name"), "brand_id", "category_id", "price")


def build_items(staging: DataFrame, brands: DataFrame, categories: DataFrame,
                stored: DataFrame | None = None) -> DataFrame:
    """One row (hence one price) per item code."""
    chosen = first_per_key(item_candidates(staging, brands, categories), ["item_code"], ["id"],
                           ITEM_VALUES)
    new = insert_if_absent(chosen, stored, ["item_code"])
    return _number(new, stored, "item_id", ["item_code"], ["item_code", *ITEM_VALUES])


# ---------------------------------------------------------------- sales

SALE_VALUES = ["client_id", "salesman_id", "start_date", "end_date"]


def sale_candidates(staging: DataFrame, clients: DataFrame, salesmen: DataFrame,
                    fan_out: bool = True) -> DataFrame:
    """Receipt lines that find their customer and salesperson.

    Salespeople are looked up by name alone, so a name stored for several
    stores matches each of them (``fan_out``).  Without fan-out each name
    maps to its lowest id, which is the one any first-per-key choice keeps.
    """
    cl = clients.select("client_code", "client_id")
    sm = salesmen.select("salesman_name", "salesman_id")
    if not fan_out:
        sm = sm.groupBy("salesman_name").agg(F.min("salesman_id").alias("salesman_id"))
    sm = broadcast_if_small(sm, rows_of=salesmen)
    lines = (staging.where(F.col("ficheno").isNotNull() & F.col("date_").isNotNull())
             .select("id", "ficheno", "date_", "clientcode", "salesman", "startdate", "enddate"))
    joined = lookup_join(lines, cl, "clientcode", "client_code", "inner",
                         ["id", "ficheno", "date_"], rows_of=clients)
    joined = joined.join(sm, joined["salesman"] == sm["salesman_name"])
    return joined.select("id", F.col("ficheno").alias("fisheno"), F.col("date_").alias("date"),
                         "client_id", "salesman_id",
                         epoch_to_null("startdate").alias("start_date"),
                         epoch_to_null("enddate").alias("end_date"))


def build_sales(staging: DataFrame, clients: DataFrame, salesmen: DataFrame,
                stored: DataFrame | None = None) -> DataFrame:
    """One row per (receipt number, date), earliest staged line first."""
    cand = sale_candidates(staging, clients, salesmen, fan_out=False)
    chosen = first_per_key(cand, ["fisheno", "date"], ["id"], SALE_VALUES)
    new = insert_if_absent(chosen, stored, ["fisheno", "date"])
    return _number(new, stored, "sale_id", ["fisheno", "date"], ["fisheno", "date", *SALE_VALUES])


# ---------------------------------------------------------------- sale items

SALE_ITEM_COLUMNS = ["sale_id", "item_id", "amount", "line_net_total", "line_net"]


def sale_item_rows(staging: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """Lines that find their receipt and item and carry all three measures."""
    it = items.select("item_code", "item_id")
    s = sales.select("fisheno", "date", "sale_id")
    lines = (staging.where(F.col("amount").isNotNull() & F.col("linenettotal").isNotNull()
                           & F.col("linenet").isNotNull())
             .select("ficheno", "date_", "itemcode", "amount", "linenettotal", "linenet"))
    joined = lookup_join(lines, it, "itemcode", "item_code", "inner",
                         ["ficheno", "date_", "amount"], rows_of=items)
    joined = joined.join(s, (joined["ficheno"] == s["fisheno"]) & (joined["date_"] == s["date"]))
    return joined.select("sale_id", "item_id", zero_to_null("amount").alias("amount"),
                         zero_to_null("linenettotal").alias("line_net_total"),
                         zero_to_null("linenet").alias("line_net"))


def build_sale_items(staging: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """One row per matching line, repeats kept; always rebuilt from staging."""
    return _number(sale_item_rows(staging, sales, items), None, "sale_item_id",
                   SALE_ITEM_COLUMNS, SALE_ITEM_COLUMNS)


# ---------------------------------------------------------------- the model

class Model(dict):
    """The eight normalised tables by name."""


def build_model(staging: DataFrame, stored: dict[str, DataFrame] | None = None,
                fill_coordinates: bool = False) -> Model:
    """Builds all eight tables in dependency order (ids materialised).

    ``stored`` maps table names to tables already written; those are
    extended rather than rebuilt, except ``sale_items`` which always is.
    A store number with two different tuples stops the build; see
    :func:`build_branches` for ``fill_coordinates``.
    """
    stored = stored or {}
    m = Model()
    m["branches"] = build_branches(staging, stored.get("branches"),
                                   fill_coordinates=fill_coordinates)
    m["clients"] = build_clients(staging, stored.get("clients"))
    m["brands"] = build_brands(staging, stored.get("brands"))
    m["categories"] = build_categories(staging, stored.get("categories"))
    m["salesmen"] = build_salesmen(staging, m["branches"], stored.get("salesmen"))
    m["items"] = build_items(staging, m["brands"], m["categories"], stored.get("items"))
    m["sales"] = build_sales(staging, m["clients"], m["salesmen"], stored.get("sales"))
    m["sale_items"] = build_sale_items(staging, m["sales"], m["items"])
    return m


# ---------------------------------------------------------------- lookups

def line_lookups(staging: DataFrame, model: Model) -> DataFrame:
    """Every staging line with the ids of all its lookups (NULL: no match).

    Salespeople fan out: a name stored for several stores gives one row per
    store; a line without a match keeps one row with a NULL id.  Lines
    without a key are spread over the tasks of the larger lookups.
    """
    br = broadcast_if_small(model["branches"].select("branch_nr", "branch_id"))
    bd = broadcast_if_small(model["brands"].where(F.col("brand_code").isNotNull())
                            .select("brand_code", "brand_id"))
    ca = _category_lookup(model["categories"])
    cl = model["clients"].select("client_code", "client_id")
    sm = broadcast_if_small(model["salesmen"].select("salesman_name", "salesman_id"),
                            rows_of=model["salesmen"])
    it = model["items"].select("item_code", "item_id")
    sa = model["sales"].select("fisheno", "date", "sale_id", present_key_slot("sale_id").alias("s_slot"))
    t = staging.select("id", "branchnr", "brandcode", *CATEGORY_LEVELS, "clientcode", "salesman",
                       "ficheno", "date_", "itemcode",
                       absent_key_slot(["ficheno", "date_"], ["id", "itemcode"]).alias("slot"))
    t = t.join(br, t["branchnr"] == br["branch_nr"], "left")
    t = t.join(bd, t["brandcode"] == bd["brand_code"], "left")
    t = t.join(ca, category_match(t, ca), "left")
    t = lookup_join(t, cl, "clientcode", "client_code", "left", ["id", "itemcode", "date_"],
                    rows_of=model["clients"])
    t = t.join(sm, t["salesman"] == sm["salesman_name"], "left")
    t = lookup_join(t, it, "itemcode", "item_code", "left", ["id", "ficheno", "date_"],
                    rows_of=model["items"])
    t = t.join(sa, (t["ficheno"] == sa["fisheno"]) & (t["date_"] == sa["date"])
               & (t["slot"] == sa["s_slot"]), "left")
    return t.select("id", "branch_id", "brand_id", "category_id", "client_id", "salesman_id",
                    "sale_id", "item_id")


__all__ = [
    "IntegrityError", "Model", "build_branches", "build_brands", "build_categories",
    "build_clients", "build_items", "build_model", "build_sale_items", "build_sales",
    "build_salesmen", "gender_length_violations", "line_lookups",
]


# Reference SQL (DuckDB, over a view ``temp_data``): the eight tables as
# common table expressions.  It assumes no store conflicts; the tests
# compare each builder above with the matching SELECT.

MODEL_CTES_SQL = """
WITH branches AS (
  SELECT row_number() OVER (ORDER BY branch_nr) AS branch_id, * FROM (
    SELECT DISTINCT branchnr AS branch_nr, branch AS branch_name, city, region,
           nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude
    FROM temp_data
    WHERE branchnr IS NOT NULL AND branch IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL)),
salesmen AS (
  SELECT row_number() OVER (ORDER BY salesman_name, branch_id) AS salesman_id, * FROM (
    SELECT DISTINCT t.salesman AS salesman_name, b.branch_id
    FROM temp_data t JOIN branches b ON t.branchnr = b.branch_nr WHERE t.salesman IS NOT NULL)),
clients AS (
  SELECT row_number() OVER (ORDER BY client_code) AS client_id, client_code, client_name, gender
  FROM (SELECT *, row_number() OVER (PARTITION BY client_code ORDER BY id NULLS LAST,
                  client_name NULLS LAST, gender NULLS LAST) AS rn
        FROM (SELECT id, clientcode AS client_code, clientname AS client_name,
                     rtrim(nullif(gender, '')) AS gender
              FROM temp_data WHERE clientcode IS NOT NULL AND clientname IS NOT NULL))
  WHERE rn = 1),
brand_candidates AS (
  SELECT id, nullif(brandcode, '') AS brand_code, nullif(brand, '') AS brand_name
  FROM temp_data WHERE brandcode IS NOT NULL AND brand IS NOT NULL),
brands AS (
  SELECT row_number() OVER (ORDER BY grp, brand_code NULLS LAST, brand_name NULLS LAST) AS brand_id,
         brand_code, brand_name
  FROM (SELECT 0 AS grp, brand_code, brand_name
        FROM (SELECT *, row_number() OVER (PARTITION BY brand_code ORDER BY id NULLS LAST,
                        brand_name NULLS LAST) AS rn
              FROM brand_candidates WHERE brand_code IS NOT NULL) WHERE rn = 1
        UNION ALL
        SELECT DISTINCT 1 AS grp, brand_code, brand_name FROM brand_candidates
        WHERE brand_code IS NULL)),
categories AS (
  SELECT row_number() OVER (ORDER BY category_name1 NULLS LAST, category_name2 NULLS LAST,
                                     category_name3 NULLS LAST) AS category_id, * FROM (
    SELECT DISTINCT nullif(category_name1, '') AS category_name1,
           nullif(nullif(category_name2, ''), 'N/A') AS category_name2,
           nullif(nullif(category_name3, ''), 'N/A') AS category_name3
    FROM temp_data WHERE category_name1 IS NOT NULL)),
items AS (
  SELECT row_number() OVER (ORDER BY item_code) AS item_id, item_code, item_name, brand_id,
         category_id, price
  FROM (SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY id NULLS LAST,
                  item_name NULLS LAST, brand_id NULLS LAST, category_id NULLS LAST,
                  price NULLS LAST) AS rn
        FROM (SELECT t.id, t.itemcode AS item_code, t.itemname AS item_name, b.brand_id,
                     c.category_id, t.price
              FROM temp_data t
              JOIN brands b ON t.brandcode = b.brand_code
              JOIN categories c ON t.category_name1 = c.category_name1
                AND t.category_name2 IS NOT DISTINCT FROM c.category_name2
                AND t.category_name3 IS NOT DISTINCT FROM c.category_name3
              WHERE t.itemcode IS NOT NULL AND t.itemname IS NOT NULL AND t.price IS NOT NULL))
  WHERE rn = 1),
sales AS (
  SELECT row_number() OVER (ORDER BY fisheno, date) AS sale_id, fisheno, date, client_id,
         salesman_id, start_date, end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY fisheno, date ORDER BY id NULLS LAST,
                  client_id NULLS LAST, salesman_id NULLS LAST, start_date NULLS LAST,
                  end_date NULLS LAST) AS rn
        FROM (SELECT t.id, t.ficheno AS fisheno, t.date_ AS date, cl.client_id, s.salesman_id,
                     nullif(t.startdate, TIMESTAMP '1970-01-01 00:00:00') AS start_date,
                     nullif(t.enddate, TIMESTAMP '1970-01-01 00:00:00') AS end_date
              FROM temp_data t
              JOIN clients cl ON t.clientcode = cl.client_code
              JOIN salesmen s ON t.salesman = s.salesman_name
              WHERE t.ficheno IS NOT NULL AND t.date_ IS NOT NULL))
  WHERE rn = 1),
sale_items AS (
  SELECT row_number() OVER (ORDER BY sale_id, item_id, amount NULLS LAST,
                                     line_net_total NULLS LAST, line_net NULLS LAST)
           AS sale_item_id, * FROM (
    SELECT s.sale_id, i.item_id, nullif(t.amount, 0) AS amount,
           nullif(t.linenettotal, 0) AS line_net_total, nullif(t.linenet, 0) AS line_net
    FROM temp_data t
    JOIN sales s ON t.ficheno = s.fisheno AND t.date_ = s.date
    JOIN items i ON t.itemcode = i.item_code
    WHERE t.amount IS NOT NULL AND t.linenettotal IS NOT NULL AND t.linenet IS NOT NULL))
"""

BUILD_BRANCHES_SQL = MODEL_CTES_SQL + "SELECT * FROM branches"
BUILD_SALESMEN_SQL = MODEL_CTES_SQL + "SELECT * FROM salesmen"
BUILD_CLIENTS_SQL = MODEL_CTES_SQL + "SELECT * FROM clients"
BUILD_BRANDS_SQL = MODEL_CTES_SQL + "SELECT * FROM brands"
BUILD_CATEGORIES_SQL = MODEL_CTES_SQL + "SELECT * FROM categories"
BUILD_ITEMS_SQL = MODEL_CTES_SQL + "SELECT * FROM items"
BUILD_SALES_SQL = MODEL_CTES_SQL + "SELECT * FROM sales"
BUILD_SALE_ITEMS_SQL = MODEL_CTES_SQL + "SELECT * FROM sale_items"

LINE_LOOKUPS_SQL = MODEL_CTES_SQL + """
SELECT t.id, b.branch_id, br.brand_id, c.category_id, cl.client_id, s.salesman_id, sa.sale_id,
       i.item_id
FROM temp_data t
LEFT JOIN branches b ON t.branchnr = b.branch_nr
LEFT JOIN brands br ON t.brandcode = br.brand_code
LEFT JOIN categories c ON t.category_name1 = c.category_name1
  AND t.category_name2 IS NOT DISTINCT FROM c.category_name2
  AND t.category_name3 IS NOT DISTINCT FROM c.category_name3
LEFT JOIN clients cl ON t.clientcode = cl.client_code
LEFT JOIN salesmen s ON t.salesman = s.salesman_name
LEFT JOIN items i ON t.itemcode = i.item_code
LEFT JOIN sales sa ON t.ficheno = sa.fisheno AND t.date_ = sa.date
"""

GENDER_LENGTH_VIOLATIONS_SQL = """
SELECT DISTINCT clientcode AS client_code, nullif(gender, '') AS gender
FROM temp_data
WHERE clientcode IS NOT NULL AND clientname IS NOT NULL
  AND length(rtrim(nullif(gender, ''))) > 1
"""


# ---------------------------------------------------------------- single lookups

def _line_lookup(staging: DataFrame, table: DataFrame, id_col: str, condition, columns) -> DataFrame:
    t = staging.select("id", *columns)
    lk = broadcast_if_small(table, rows_of=table)
    return t.join(lk, condition(t, lk)).select("id", id_col)


def join_branch(staging: DataFrame, branches: DataFrame) -> DataFrame:
    """(line id, store id) of every line whose store number is stored."""
    b = branches.select("branch_nr", "branch_id")
    return _line_lookup(staging, b, "branch_id", lambda t, x: t["branchnr"] == x["branch_nr"],
                        ["branchnr"])


def join_brand(staging: DataFrame, brands: DataFrame) -> DataFrame:
    """(line id, brand id) of every line whose raw brand code is stored."""
    b = brands.where(F.col("brand_code").isNotNull()).select("brand_code", "brand_id")
    return _line_lookup(staging, b, "brand_id", lambda t, x: t["brandcode"] == x["brand_code"],
                        ["brandcode"])


def join_category(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """(line id, category id): raw level 1 equal, levels 2 and 3 NULL-safe equal."""
    c = categories.select("category_id", F.col("category_name1").alias("c_name1"),
                          F.col("category_name2").alias("c_name2"),
                          F.col("category_name3").alias("c_name3"))
    return _line_lookup(staging, c, "category_id", category_match, CATEGORY_LEVELS)


def join_client(staging: DataFrame, clients: DataFrame) -> DataFrame:
    """(line id, client id) of every line whose client code text is stored."""
    c = clients.select("client_code", "client_id")
    t = staging.select("id", "clientcode", "itemcode", "date_")
    return lookup_join(t, c, "clientcode", "client_code", "inner", ["id", "itemcode", "date_"],
                       rows_of=clients).select("id", "client_id")


def join_salesman(staging: DataFrame, salesmen: DataFrame) -> DataFrame:
    """(line id, salesman id) by name alone: one row per store holding the name."""
    s = salesmen.select("salesman_name", "salesman_id")
    return _line_lookup(staging, s, "salesman_id",
                        lambda t, x: t["salesman"] == x["salesman_name"], ["salesman"])


def join_sale(staging: DataFrame, sales: DataFrame) -> DataFrame:
    """(line id, sale id) of every line whose (number, date) is a stored receipt."""
    s = sales.select("fisheno", "date", "sale_id")
    t = staging.select("id", "ficheno", "date_")
    return t.join(s, (t["ficheno"] == s["fisheno"]) & (t["date_"] == s["date"])).select("id",
                                                                                        "sale_id")


def join_item(staging: DataFrame, items: DataFrame) -> DataFrame:
    """(line id, item id) of every line whose item code is stored."""
    i = items.select("item_code", "item_id")
    t = staging.select("id", "itemcode", "ficheno", "date_")
    return lookup_join(t, i, "itemcode", "item_code", "inner", ["id", "ficheno", "date_"],
                       rows_of=items).select("id", "item_id")


JOIN_BRANCH_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, b.branch_id FROM temp_data t JOIN branches b ON t.branchnr = b.branch_nr")
JOIN_BRAND_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, b.brand_id FROM temp_data t JOIN brands b ON t.brandcode = b.brand_code")
JOIN_CATEGORY_SQL = MODEL_CTES_SQL + """
SELECT t.id, c.category_id FROM temp_data t JOIN categories c
  ON t.category_name1 = c.category_name1
 AND t.category_name2 IS NOT DISTINCT FROM c.category_name2
 AND t.category_name3 IS NOT DISTINCT FROM c.category_name3
"""
JOIN_CLIENT_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, c.client_id FROM temp_data t JOIN clients c ON t.clientcode = c.client_code")
JOIN_SALESMAN_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, s.salesman_id FROM temp_data t JOIN salesmen s ON t.salesman = s.salesman_name")
JOIN_SALE_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, s.sale_id FROM temp_data t JOIN sales s ON t.ficheno = s.fisheno AND t.date_ = s.date")
JOIN_ITEM_SQL = MODEL_CTES_SQL + (
    "SELECT t.id, i.item_id FROM temp_data t JOIN items i ON t.itemcode = i.item_code")
