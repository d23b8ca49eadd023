"""Incrementally ingest CSV exports as they arrive in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hydroprofile.filesystem import escape_glob
from hydroprofile.operators.cleaning import clean
from hydroprofile.schema import CLEAN_SCHEMA
from hydroprofile.sources.csv_exports import FILE_ID, CsvExports
from hydroprofile.sources.tables import disable_max_file_age
from hydroprofile.sources.versioned import AppendedTable
from hydroprofile.streaming.jobs import StreamJob

FILES_PER_BATCH = 1000


class ExportIngestJob(StreamJob):
    """Append the clean readings from each new CSV file under a location exactly once.

    The stream tracks which files are new. Each micro-batch is parsed using its files' own headers
    and committed under its batch ID, so replaying a batch after a crash is idempotent.
    Files must appear atomically, for example by being moved into place.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        folder: str,
        file_id: Column | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        file_stream = (
            disable_max_file_age(spark.readStream.format("binaryFile"))
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
            .load(location)
        )
        super().__init__(file_stream.select("path"), folder)
        self._file_id = col("path") if file_id is None else file_id
        id_type = self.stream.select(self._file_id).dtypes[0][1]
        schema = f"{FILE_ID} {id_type}, {CLEAN_SCHEMA}"
        self._batches = AppendedTable(spark, f"{folder}/batches", schema)

    def read(self) -> DataFrame:
        return self._batches.read_since()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.collect()
        if not files or self._batches.has(batch_id):
            return
        paths = [escape_glob(file.path) for file in files]
        raw_df = CsvExports(self.spark, paths, self._file_id).raw_readings()
        self._batches.write(clean(raw_df, keep=(FILE_ID,)), version=batch_id)
