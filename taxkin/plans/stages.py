"""Tables that a job writes one after the other, and how a stopped job goes on.

Beside each table lies a record of the inputs it was made from and of what was counted while it
was written.  The record comes after the table, so a table without a valid one counts as
unfinished.  A job that resumes takes every finished table whose inputs are unchanged.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from taxkin.config import SurveyConfig
from taxkin.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from taxkin.sources.files import exists, list_files, read_text, write_text
from taxkin.sources.sinks import write_table
from taxkin.sources.tables import table_path


def input_state(spark: SparkSession, data_dir: str, tables: Iterable[str], cfg: SurveyConfig) -> str:
    """Digest of the rule parameters and of each table's files: their names, sizes and times of change."""
    files = [list_files(spark, table_path(data_dir, name)) for name in tables]
    return hashlib.sha256(repr((files, cfg)).encode()).hexdigest()


@dataclass
class JobOutputs:
    """Paths of the tables a job wrote, by name, and what was counted in them.

    ``made_from`` is the ``input_state`` of the stages to come.  With ``resume``, tables that an earlier
    run finished from the same state are kept.
    """

    out_dir: str
    paths: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    made_from: str | None = None
    resume: bool = False

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _record(self, name: str) -> str:
        return os.path.join(self.out_dir, "stages", f"{name}.json")

    def _finished(self, spark: SparkSession, name: str, layout: list) -> dict[str, int] | None:
        """What was counted in a finished table that still holds and is stored as ``layout`` says, or None."""
        if not (self.resume and self.made_from and exists(spark, self._record(name)) and exists(spark, self.path(name))):
            return None
        try:
            record = json.loads(read_text(spark, self._record(name)))
        except ValueError:  # the job stopped while it wrote the record
            return None
        return record["counts"] if (record["made_from"], record["layout"]) == (self.made_from, layout) else None

    def materialize(self, df: DataFrame, name: str, fmt: str = "parquet", count: Sequence[Column] = (),
                    key: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, counting ``count`` on the way, and read it back.

        CSV tables are for others to read: for them ``df`` itself is returned.  A Parquet table is
        stored in buckets of ``key`` if one is given.
        """
        spark, path = df.sparkSession, self.path(name)
        buckets = bucket_count(spark) if key else 0
        layout = [fmt, key, buckets]
        counts = self._finished(spark, name, layout)
        if counts is None:
            if exists(spark, self._record(name)):
                write_text(spark, self._record(name), "")  # the old table is about to go
            seen = Observation(name)
            observed = df.observe(seen, *count) if count else df
            if key:
                write_bucketed(observed, path, key, buckets)
            else:
                write_table(observed, path, fmt=fmt)
            counts = dict(seen.get) if count else {}
            record = {"made_from": self.made_from, "layout": layout, "counts": counts}
            write_text(spark, self._record(name), json.dumps(record))
        self.counts.update(counts)
        self.paths[name] = path
        if key:
            return read_bucketed(spark, path, key, buckets)
        return spark.read.parquet(path) if fmt == "parquet" else df
