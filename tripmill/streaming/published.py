"""Stream newly published monthly files (gzip CSV or Parquet, with varying schemas) into one typed table.

No single file source can read this mix of formats and schemas, so the stream contains only file paths. Each
micro-batch then reads its deliveries (single files or directories of part files) in full, using each delivery's
own header or schema.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.filesystem import (
    base_name,
    find_first_data_file,
    join_path,
    qualify_path,
    read_bytes,
)
from tripmill.operators.combine import union_all
from tripmill.operators.conform import (
    OTHER_COLUMNS,
    REJECT_REASON_COLUMN,
    columns_to_json,
    conform_to_schema,
    pack_unknown_columns,
    reject_reason,
)
from tripmill.operators.csv_columns import parse_headers, parse_csv
from tripmill.schema import MissingColumnsError, Service, to_ddl_schema
from tripmill.scratch import materialize
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.store import get_quarantine_name
from tripmill.sources.csv_text import CsvText, read_csv_headers, read_csv_lines
from tripmill.sources.literals import create_literal_df
from tripmill.sources.parquet_files import scan_deliveries
from tripmill.streaming.arrivals import (
    DEFAULT_BATCH_FILES,
    run_available_now,
    read_file_path_stream,
)
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)

_LINEAGE_TYPES = {"source_file": "string", "row_index": "bigint"}
_REJECT_TYPES = {REJECT_REASON_COLUMN: "string", "record": "string"}

# Spark error classes that indicate a bad input file rather than a cluster failure.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|COLUMN_ALREADY_EXISTS|PARQUET_TYPE_"
    r"|DATATYPE_MISMATCH\.CAST)[^\n]*"
)

logger = logging.getLogger(__name__)


def ingest_new_files(
    catalog: Catalog,
    input_dir: str,
    table: str,
    checkpoint: str,
    service: Service,
    batch_files: int = DEFAULT_BATCH_FILES,
) -> None:
    """Ingest the deliveries added to ``input_dir`` since the last run; see ``FileIngestor``."""
    run_available_now(
        FileIngestor(catalog, input_dir, table, service).job(checkpoint, batch_files)
    )


@dataclass(frozen=True)
class FileIngestor:
    """Appends each delivery in ``inbox`` to ``table`` exactly once.

    A directory of part files must be moved into ``inbox`` atomically.

    Valid records are tagged with their ``source_file`` and ``row_index``, and columns outside the service's schema
    are stored as JSON in ``other_columns``. Each ``record`` with the wrong number of fields or a value invalid for
    its type is written to the quarantine table with a reject reason. A file that is unreadable or missing a trip
    column produces one quarantine row with a null ``row_index``; it contributes no records and does not block other
    files. Zero-byte files are silently ignored.
    """

    catalog: Catalog
    inbox: str
    table: str
    service: Service

    def job(
        self, checkpoint: str, batch_files: int = DEFAULT_BATCH_FILES
    ) -> DataStreamWriter:
        """Build the stream writer, which processes at most ``batch_files`` deliveries per micro-batch."""
        spark = self.catalog.spark
        for table, types in (
            (self.table, self._accepted_types),
            (get_quarantine_name(self.table), _LINEAGE_TYPES | _REJECT_TYPES),
        ):
            self.catalog.ensure(
                table,
                with_batch_id(create_literal_df(spark, [], to_ddl_schema(types))),
                partition_by=[BATCH_ID_COLUMN],
            )
        return foreach_batch_writer(
            read_file_path_stream(spark, self.inbox, batch_files),
            checkpoint,
            self._store,
        )

    @property
    def _accepted_types(self) -> dict[str, str]:
        return _LINEAGE_TYPES | self.service.known_types | {OTHER_COLUMNS: "string"}

    def _store(self, new_files: DataFrame, batch_id: int) -> None:
        """Ingest the deliveries whose first part file is in this batch. Other part files do not trigger ingestion."""
        spark = self.catalog.spark
        input_dir = qualify_path(self.catalog.spark, self.inbox)
        part_files = {qualify_path(spark, row.path) for row in new_files.collect()}
        delivery_paths = {
            join_path(input_dir, part_file.removeprefix(input_dir).split("/")[1])
            for part_file in part_files
        }
        if paths := sorted(
            path
            for path in delivery_paths
            if find_first_data_file(spark, path) in part_files
        ):
            records = self._judge_or_refuse(paths)
            is_valid = F.col(REJECT_REASON_COLUMN).isNull()
            trips = records.filter(is_valid).drop(*_REJECT_TYPES)
            rejects = records.filter(~is_valid).select(*_LINEAGE_TYPES, *_REJECT_TYPES)
            self.catalog.overwrite_partitions(
                self.table, with_batch_id(trips, batch_id)
            )
            self.catalog.overwrite_partitions(
                get_quarantine_name(self.table), with_batch_id(rejects, batch_id)
            )
            logger.info("Batch %d took %s", batch_id, ", ".join(map(base_name, paths)))

    def _judge_or_refuse(self, paths: Sequence[str]) -> DataFrame:
        """Validate and materialize all records. On a file error, bisect ``paths`` to isolate and reject the bad file."""
        spark = self.catalog.spark
        empty_df = create_literal_df(
            spark, [], to_ddl_schema(self._accepted_types | _REJECT_TYPES)
        )
        try:
            parquet_paths = [
                path
                for path in paths
                if read_bytes(spark, find_first_data_file(spark, path), 4) == b"PAR1"
            ]
            csv_paths = [path for path in paths if path not in parquet_paths]
            return materialize(
                union_all(
                    [
                        empty_df,
                        *self._judge_parquet(parquet_paths),
                        *self._judge_csv(csv_paths),
                    ]
                )
            )
        except MissingColumnsError as error:
            reason = str(error)
        except (Py4JJavaError, PySparkException) as error:
            if not (error_match := _FILE_ERROR_PATTERN.search(str(error))):
                raise
            reason = f"unreadable: {error_match[0]}"
        if len(paths) > 1:
            return union_all(
                self._judge_or_refuse(half) for half in (paths[::2], paths[1::2])
            )
        logger.warning("Refusing %s: %s", paths[0], reason)
        rejected_df = create_literal_df(
            spark,
            [(base_name(paths[0]), reason)],
            f"source_file string, {REJECT_REASON_COLUMN} string",
        )
        return union_all([empty_df, rejected_df])

    def _judge_parquet(self, paths: Sequence[str]) -> list[DataFrame]:
        types = self.service.known_types
        validated_dfs = []
        for df in scan_deliveries(self.catalog.spark, paths, self.service):
            reason = reject_reason(df, types, strict_times=True)
            record = F.when(
                reason.isNotNull(), columns_to_json(df.drop(*_LINEAGE_TYPES).columns)
            )
            # Pack the reason and raw record into one struct under a reserved name so they survive schema conversion.
            flagged = df.withColumn(
                REJECT_REASON_COLUMN,
                F.struct(reason.alias(REJECT_REASON_COLUMN), record.alias("record")),
            )
            typed = pack_unknown_columns(
                conform_to_schema(flagged, types),
                [*_LINEAGE_TYPES, *types, REJECT_REASON_COLUMN],
            )
            validated_dfs.append(
                typed.select(*self._accepted_types, f"{REJECT_REASON_COLUMN}.*")
            )
        return validated_dfs

    def _judge_csv(self, paths: Sequence[str]) -> list[DataFrame]:
        if not paths:
            return []
        spark = self.catalog.spark
        types = self.service.known_types
        headers = parse_headers(read_csv_headers(spark, paths), self.service.types)
        is_valid_header = F.size("missing") == 0
        reason = F.concat(F.lit("header lacks "), F.array_join("missing", ", ")).alias(
            REJECT_REASON_COLUMN
        )
        columns_by_file = {
            row.source_file: row.names
            for row in headers.filter(is_valid_header).collect()
        }
        extra_types = {
            name: "string"
            for columns in columns_by_file.values()
            for name in columns
            if name not in types
        }
        lines = read_csv_lines(
            spark, [path for path in paths if base_name(path) in columns_by_file]
        )
        csv_text = CsvText(headers.filter(is_valid_header), lines)
        parsed = parse_csv(
            csv_text, self.service.types, self.service.optional_types | extra_types
        )
        typed = pack_unknown_columns(
            parsed, [name for name in parsed.columns if name not in extra_types]
        )
        renamed = typed.withColumnsRenamed(
            {"line_id": "row_index", "line_text": "record"}
        )
        return [renamed, headers.filter(~is_valid_header).select("source_file", reason)]
