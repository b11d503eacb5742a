"""Read input tables from ``NAME.parquet`` files or folders, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeshelf import schemas

INPUT_SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS,
    "scrape_runs": schemas.SCRAPE_RUNS,
    "keyword_responses": schemas.KEYWORD_RESPONSES,
    "landed_files": schemas.LANDED_FILES,
    "crawl_targets": schemas.CRAWL_TARGETS,
    "seen_pages": schemas.SEEN_PAGES,
    "fetched_pages": schemas.FETCHED_PAGES,
    "stored_suppliers": schemas.SUPPLIERS,
    "stored_products": schemas.PRODUCTS,
}


@dataclass(frozen=True)
class Tables:
    """Lazy reader for the input tables under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_increment: int = 1000) -> DataFrame:
        """Read the named table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # A file stream source must be a directory or a glob; this glob also matches a single file.
        return reader.option("maxFilesPerTrigger", files_per_increment).parquet(
            self.path(f"{{{name}}}")
        )
