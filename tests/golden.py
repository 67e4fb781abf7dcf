"""A six-line hand-made export with known mart values (all names are made up)."""

from starloom.schema import SOURCE_FIELDS

FIELDS = ["id"] + SOURCE_FIELDS[1:]

# id, customer (first, last, country), product (name, category, price, rating, reviews),
# store (name, city, country), supplier (name, country), sale_date, sale_quantity, sale_total_price
GOLDEN_LINES = [
    ("1", "Ada", "Ng", "FR", "Leash", "Gear", "10.0", "4.5", "10", "North", "Paris", "FR", "Acme", "DE", "1/15/2021", "2", "20.00"),
    ("2", " Ada ", "Ng", "FR", "Leash", "Gear", "10", "4.5", "10", "North", "Paris", "FR", "Acme", "DE", "01/31/2021", "1", "10.50"),
    ("3", "Bo", "", "FR", "Kibble", "Food", "5.0", "3.0", "7", "South", "Paris", "US", "Bolt", "DE", "3/1/2021", "3", "15.00"),
    ("4", "Cy", "Oz", "US", "Kibble", "Food", "6.0", "3.0", "7", "South", "Paris", "US", "Bolt", "DE", "1/1/2022", "3.9", "18.00"),
    ("5", "Cy", "Oz", "US", "Ball", "Gear", "2.0", "n/a", "", "East", "Lyon", "FR", "Acme", "DE", "2/30/2021", "abc", "4.00"),
    ("3", "Bo", "", "FR", "Kibble", "Food", "5.0", "3.0", "7", "South", "Paris", "US", "Bolt", "DE", "3/1/2021", "3", "15.00"),
]

_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_country",
    "product_name", "product_category", "product_price", "product_rating", "product_reviews",
    "store_name", "store_city", "store_country", "supplier_name", "supplier_country",
    "sale_date", "sale_quantity", "sale_total_price",
]


def golden_records(spark, source_file="landing/golden.csv"):
    rows = []
    for line_no, values in enumerate(GOLDEN_LINES, start=1):
        given = dict(zip(_COLUMNS, values))
        rows.append((source_file, line_no, *[given.get(f) for f in FIELDS]))
    schema = "source_file string, source_line long, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema)
