"""Explicit schemas for the input tables, listing stages and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCHEMA_VERSION = "v2"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``name=type`` fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the given order."""
    return StructType([schema[name] for name in names])


LISTING = columns(
    id=TEXT,
    title=TEXT,
    category=TEXT,
    price_raw=TEXT,
    price=DOUBLE,
    currency=TEXT,
    unit=TEXT,
    moq=INT,
    supplier=TEXT,
    city=TEXT,
    state=TEXT,
    location=TEXT,
    rating=DOUBLE,
    response_rate_pct=DOUBLE,
    response_time=TEXT,
    certification=TEXT,
    years_in_business=INT,
    listed_date=TEXT,
    source=TEXT,
    url=TEXT,
)
ENRICHMENT = columns(
    price_usd=DOUBLE,
    price_eur=DOUBLE,
    related_keywords=TEXT,
    country_region=TEXT,
    country_subregion=TEXT,
)
DERIVED = columns(
    schema_version=TEXT,
    price_anomaly=FLAG,
    category_label=TEXT,
    region=TEXT,
    price_bucket=TEXT,
    response_tier=TEXT,
    supplier_maturity=TEXT,
    quality_score=DOUBLE,
)
CLEAN_FIELDS = columns(LISTING, ENRICHMENT, DERIVED)
CLEAN_LISTINGS = columns(columns(seq=LONG), CLEAN_FIELDS)

# Search pages show only ten of the twenty listing fields.
PAGE_FIELDS = select_fields(
    LISTING,
    "id",
    "title",
    "category",
    "price_raw",
    "price",
    "currency",
    "supplier",
    "location",
    "url",
    "source",
)
PAGE_LISTINGS = columns(columns(run_id=TEXT, fetch_id=LONG, card_no=INT), PAGE_FIELDS)

RAW_LISTINGS = columns(columns(seq=LONG, run_id=TEXT, scraped_at=TIME), LISTING)
SCRAPE_RUNS = columns(
    run_id=TEXT, started_at=TIME, loaded_at=TIME, fx_payload=TEXT, country_payload=TEXT
)
KEYWORD_RESPONSES = columns(
    response_id=LONG, phrase=TEXT, fetched_at=TIME, payload=TEXT
)
LANDED_FILES = columns(file_id=LONG, run_id=TEXT, file_name=TEXT, payload=TEXT)
CRAWL_TARGETS = columns(term=TEXT, category=TEXT)
SEEN_PAGES = columns(url_id=TEXT)
FETCHED_PAGES = columns(
    fetch_id=LONG,
    run_id=TEXT,
    url=TEXT,
    category=TEXT,
    attempt=INT,
    fetched_at=TIME,
    http_status=INT,
    html=TEXT,
)

SUPPLIERS = columns(
    supplier_id=TEXT,
    name=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    rating=DOUBLE,
    response_rate_pct=DOUBLE,
    years_in_business=INT,
    supplier_maturity=TEXT,
    certification=TEXT,
    first_seen=DATE,
    last_seen=DATE,
)
PRODUCTS = columns(
    id=TEXT,
    title=TEXT,
    category=TEXT,
    category_label=TEXT,
    price=DOUBLE,
    price_usd=DOUBLE,
    price_eur=DOUBLE,
    price_raw=TEXT,
    price_bucket=TEXT,
    price_anomaly=FLAG,
    currency=TEXT,
    unit=TEXT,
    moq=INT,
    supplier_id=TEXT,
    location=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    rating=DOUBLE,
    response_rate_pct=DOUBLE,
    response_tier=TEXT,
    related_keywords=TEXT,
    country_region=TEXT,
    country_subregion=TEXT,
    certification=TEXT,
    listed_date=DATE,
    url=TEXT,
    source=TEXT,
    quality_score=DOUBLE,
    schema_version=TEXT,
    ingested_at=TIME,
)
INGESTION_RUNS = columns(
    run_id=TEXT,
    started_at=TIME,
    finished_at=TIME,
    source=TEXT,
    records_in=LONG,
    records_out=LONG,
    status=TEXT,
)
SCHEMA_MIGRATIONS = columns(version=TEXT, applied_at=TIME, description=TEXT)
