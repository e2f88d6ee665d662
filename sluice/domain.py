"""The source tables this deployment replicates.

Two source databases feed the warehouse: ``hr_prod`` (schema ``employees``,
an HR system) and ``stock_app`` (schema ``public``, a market-data feed).
Each entry is (catalog, schema, table).
"""

HR_TABLES = ("employee", "salary", "title", "department", "department_employee")
MARKET_TABLES = ("stock_quote",)

SOURCE_TABLES = tuple(("hr_prod", "employees", t) for t in HR_TABLES) + tuple(
    ("stock_app", "public", t) for t in MARKET_TABLES
)

DATA_TABLES = HR_TABLES + MARKET_TABLES


def source_of(table: str) -> tuple[str, str]:
    """(catalog, schema) of a replicated source table."""
    for catalog, schema, name in SOURCE_TABLES:
        if name == table:
            return catalog, schema
    raise KeyError(table)

# Columns of the replicated tables, in source order, as (name, Spark type).
TABLE_COLUMNS = {
    "employee": [
        ("emp_no", "bigint"), ("birth_date", "date"), ("first_name", "string"), ("last_name", "string"),
        ("gender", "string"), ("hire_date", "date"), ("email", "string"), ("profile", "string"),
        ("updated_at", "timestamp"),
    ],
    "salary": [("emp_no", "bigint"), ("amount", "decimal(12,2)"), ("from_date", "date"), ("to_date", "date")],
    "title": [("emp_no", "bigint"), ("title", "string"), ("from_date", "date"), ("to_date", "date")],
    "department": [("dept_no", "string"), ("dept_name", "string")],
    "department_employee": [("emp_no", "bigint"), ("dept_no", "string"), ("from_date", "date"), ("to_date", "date")],
    "stock_quote": [
        ("quote_id", "bigint"), ("symbol", "string"), ("quoted_at", "timestamp_ntz"), ("price", "decimal(12,4)"),
        ("volume", "bigint"), ("bid", "double"), ("ask", "double"), ("venue", "string"), ("payload", "string"),
        ("received_at", "timestamp"),
    ],
}

# Split column of each table: the first integer column named id or *_id, else the first integer column.
SPLIT_COLUMNS = {
    "employee": "emp_no", "salary": "emp_no", "title": "emp_no", "department": None,
    "department_employee": "emp_no", "stock_quote": "quote_id",
}
