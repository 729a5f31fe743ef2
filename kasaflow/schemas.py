"""Table schemas of the staging table, the normalised model and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 26 staging columns, in staging order.
STAGING = _struct(
    ("id", _L), ("itemcode", _S), ("itemname", _S), ("ficheno", _S), ("date_", _TS),
    ("amount", _D), ("price", _D), ("linenettotal", _D), ("linenet", _D),
    ("branchnr", _I), ("branch", _S), ("salesman", _S), ("city", _S), ("region", _S),
    ("latitude", _D), ("longitude", _D), ("clientcode", _S), ("clientname", _S),
    ("brandcode", _S), ("brand", _S),
    ("category_name1", _S), ("category_name2", _S), ("category_name3", _S),
    ("startdate", _TS), ("enddate", _TS), ("gender", _S),
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]
STAGING_TYPES = {f.name: f.dataType for f in STAGING.fields}

# Names a workbook header must contain, exactly and case-sensitively.
REQUIRED_HEADER = ["CLIENTCODE", "GENDER", "PRICE", "AMOUNT", "DATE_"]

BRANCHES = _struct(("branch_id", _L), ("branch_nr", _I), ("branch_name", _S), ("city", _S),
                   ("region", _S), ("latitude", _D), ("longitude", _D))
SALESMEN = _struct(("salesman_id", _L), ("salesman_name", _S), ("branch_id", _L))
CLIENTS = _struct(("client_id", _L), ("client_code", _S), ("client_name", _S), ("gender", _S))
BRANDS = _struct(("brand_id", _L), ("brand_code", _S), ("brand_name", _S))
CATEGORIES = _struct(("category_id", _L), ("category_name1", _S), ("category_name2", _S),
                     ("category_name3", _S))
ITEMS = _struct(("item_id", _L), ("item_code", _S), ("item_name", _S), ("brand_id", _L),
                ("category_id", _L), ("price", _D))
SALES = _struct(("sale_id", _L), ("fisheno", _S), ("date", _TS), ("client_id", _L),
                ("salesman_id", _L), ("start_date", _TS), ("end_date", _TS))
SALE_ITEMS = _struct(("sale_item_id", _L), ("sale_id", _L), ("item_id", _L), ("amount", _D),
                     ("line_net_total", _D), ("line_net", _D))

PURCHASES = _struct(("id", _S), ("clientcode", _L), ("gender", _S), ("price", _D),
                    ("amount", _D), ("timestamp", _TS))
DATE_PURCHASES = _struct(("id", _S), ("day", _TS), ("date_amount", _D), ("date_price", _D),
                         ("average_price", _D))
DATE_PURCHASES_BY_GENDER = _struct(("id", _S), ("gender", _S), ("day", _TS), ("date_amount", _D),
                                   ("date_price", _D), ("average_price", _D))

# Normalised tables in dependency order (parents before children).
NORMALIZED_ORDER = ["branches", "salesmen", "clients", "brands", "categories", "items", "sales",
                    "sale_items"]
NORMALIZED = {
    "branches": BRANCHES, "salesmen": SALESMEN, "clients": CLIENTS, "brands": BRANDS,
    "categories": CATEGORIES, "items": ITEMS, "sales": SALES, "sale_items": SALE_ITEMS,
}
ID_COLUMN = {
    "branches": "branch_id", "salesmen": "salesman_id", "clients": "client_id",
    "brands": "brand_id", "categories": "category_id", "items": "item_id",
    "sales": "sale_id", "sale_items": "sale_item_id",
}
# Foreign keys: (child table, child column, parent table).
REFERENCES = [
    ("salesmen", "branch_id", "branches"),
    ("items", "brand_id", "brands"),
    ("items", "category_id", "categories"),
    ("sales", "client_id", "clients"),
    ("sales", "salesman_id", "salesmen"),
    ("sale_items", "sale_id", "sales"),
    ("sale_items", "item_id", "items"),
]
ANALYTICAL = {
    "purchases": PURCHASES,
    "date_purchases": DATE_PURCHASES,
    "date_purchases_by_gender": DATE_PURCHASES_BY_GENDER,
}
