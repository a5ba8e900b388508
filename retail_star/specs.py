"""Declared shape of the five retail feeds and of the star schema.

A feed spec holds what the warehouse declares about a feed: the folder its
files land in, its columns in file order, its key, which columns may be null,
and the declared text lengths.  Every check and transformation is driven by
these specs rather than by per-feed code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

#: Open-ended validity of the current dimension version.
OPEN_END_DATE = "9999-01-01"


@dataclass(frozen=True)
class FeedSpec:
    feed: str                      # landing folder name, case-sensitive
    table: str                     # name of the landed table
    fields: tuple                  # (name, spark type) in file order, without source_file
    nullable: tuple = ()           # columns the validator allows to be null
    lengths: dict = field(default_factory=dict)   # declared text lengths, in characters
    validated: bool = True         # whether the validation gate runs on its files
    csv_header: tuple = ()         # header line of the CSV files (differs from the schema)
    dimension: str | None = None   # name of the type-2 dimension it feeds
    skey: str | None = None        # surrogate key column of that dimension

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0][0]

    @property
    def attributes(self) -> list[str]:
        """Staged columns of a dimension: everything but the key and lastmodified."""
        return [c for c in self.columns[1:] if c != "lastmodified"]

    @property
    def staged(self) -> list[str]:
        return [self.key] + self.attributes

    def schema(self, with_source: bool = True) -> T.StructType:
        cols = [T.StructField(n, t, True) for n, t in self.fields]
        if with_source:
            cols.append(T.StructField("source_file", T.StringType(), False))
        return T.StructType(cols)


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

CUSTOMERS = FeedSpec(
    feed="Customers", table="customer_feed",
    fields=(("customerid", _L), ("firstname", _S), ("lastname", _S), ("email", _S),
            ("address", _S), ("city", _S), ("state", _S), ("zipcode", _I),
            ("lastmodified", _S)),
    nullable=("lastname",),
    # Declared column lengths (characters) of the customer table.
    lengths={"firstname": 50, "lastname": 50, "email": 50, "address": 64,
             "city": 50, "state": 50, "lastmodified": 50},
    csv_header=("CustomerID", "FirstName", "LastName", "Email", "Address", "City",
                "State", "ZipCode", "LastModified"),
    dimension="customer_history", skey="customer_skey",
)

PRODUCTS = FeedSpec(
    feed="Products", table="product_feed",
    fields=(("productid", _L), ("productname", _S), ("category", _S),
            ("description", _S), ("price", MONEY), ("lastmodified", _S)),
    nullable=("price",),
    # Declared column lengths (characters) of the product table.
    lengths={"productname": 50, "category": 50, "description": 128, "lastmodified": 50},
    csv_header=("ProductID", "ProductName", "Category", "Description", "Price",
                "LastModified"),
    dimension="product_history", skey="product_skey",
)

STORES = FeedSpec(
    feed="Stores", table="store_feed",
    fields=(("storeid", _L), ("storename", _S), ("address", _S), ("city", _S),
            ("state", _S), ("zipcode", _I), ("lastmodified", _S)),
    # Declared column lengths (characters) of the store table.
    lengths={"storename": 50, "address": 64, "city": 50, "state": 50, "lastmodified": 50},
    csv_header=("StoreID", "StoreName", "Address", "City", "State", "ZipCode",
                "LastModified"),
    dimension="store_history", skey="store_skey",
)

ORDERS = FeedSpec(
    feed="Orders", table="order_feed",
    fields=(("orderid", _L), ("customerid", _L), ("storeid", _L),
            ("orderdate", T.DateType()), ("totalprice", MONEY), ("lastmodified", _S)),
    lengths={"lastmodified": 50},
    csv_header=("OrderID", "CustomerID", "StoreID", "OrderDate", "TotalPrice",
                "LastModified"),
)

ORDER_DETAILS = FeedSpec(
    feed="OrderDetails", table="order_line_feed",
    fields=(("orderid", _L), ("productid", _L), ("quantity", _I), ("price", MONEY),
            ("lastmodified", _S)),
    lengths={"lastmodified": 50},
    validated=False,
    csv_header=("OrderID", "ProductID", "Quantity", "UnitPrice", "LastModified"),
)

#: All feeds, in the order their folders are listed.
FEEDS = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_DETAILS)
FEED_NAMES = tuple(s.feed for s in FEEDS)
BY_FEED = {s.feed: s for s in FEEDS}
DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)

#: Columns of the order-line fact.
FACT_COLUMNS = ("orderid", "product_skey", "customer_skey", "store_skey", "date_key",
                "quantity", "price", "total", "grand_total")

#: Stored order-line fact rows, ``batch`` naming the OrderDetails file that added them.
FACT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("product_skey", T.LongType()),
    T.StructField("customer_skey", T.LongType()),
    T.StructField("store_skey", T.LongType()),
    T.StructField("date_key", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("total", MONEY),
    T.StructField("grand_total", MONEY),
])
