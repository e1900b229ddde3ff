"""Loading the tables of one folder and the shared intermediate results of several jobs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.operators import prepare as P
from flowguard.sources import catalog as C
from flowguard.session import file_stamp, output_dir, path_exists, write_table
from flowguard.sources.flows import distinct_flows, read_flows, scan_flow_files


_CATALOG_CACHE: dict = {}
# Part of the key of written tables: raise it when the rules that make them change.
RULES_VERSION = 2


def materialized(spark: SparkSession, name: str, stamp: tuple, build, partition_by: list[str] | None = None) -> DataFrame:
    """The table ``build()`` written once per input version under the shared folder.

    ``stamp`` identifies the input files (path, size, modification time), so a table written
    for the same input by an earlier job or process is read instead of recomputed. Reading a
    written table also cuts the lineage every later job would otherwise repeat.
    """
    tag = hashlib.sha1(repr((stamp, RULES_VERSION)).encode()).hexdigest()[:16]
    path = output_dir(spark, "materialized", name, tag)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(build(), path, partition_by)
    return spark.read.parquet(path)


@dataclass
class Tables:
    """The tables of a folder: flows as ``flow_records.parquet``, or as ``train.csv`` and ``test.csv``.

    Saved models are read from ``models_folder``, if given.
    """

    spark: SparkSession
    folder: str
    models_folder: str | None = None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def read_models(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{(self.models_folder or self.folder).rstrip('/')}/{name}.parquet")

    @cached_property
    def raw_flows(self) -> DataFrame:
        if self.flow_paths[0].endswith(".csv"):
            return scan_flow_files(self.spark, {path.rsplit("/", 1)[1].removesuffix(".csv"): path for path in self.flow_paths})
        return read_flows(self.spark, *self.flow_paths)

    @cached_property
    def flow_paths(self) -> list[str]:
        base = self.folder.rstrip("/")
        files = [f"{base}/{src}.csv" for src in (S.TRAIN_SRC, S.TEST_SRC)]
        return [f for f in files if path_exists(self.spark, f)] or [f"{base}/flow_records.parquet"]

    @cached_property
    def flows(self) -> DataFrame:
        """Distinct flows (re-delivered rows dropped), deduplicated once per input version and
        stored partitioned by source file, so jobs prune to the file they need."""
        table = materialized(self.spark, "distinct_flows", self.flow_stamp,
                             lambda: distinct_flows(self.raw_flows), [S.SOURCE])
        return table.select(*[f.name for f in S.FLOW_SCHEMA.fields])

    @cached_property
    def flow_stamp(self) -> tuple:
        return tuple(file_stamp(self.spark, path) for path in self.flow_paths)

    @cached_property
    def prepared(self) -> P.Prepared:
        """Prepared flows, written once per input version and partitioned by split."""
        p = P.prepare_flows(self.flows, stamp=self.flow_stamp)
        table = materialized(self.spark, "prepared_flows", (self.flow_stamp, S.SPLIT_SEED),
                             lambda: p.prepared, ["split"])
        return replace(p, prepared=table.select(*p.prepared.columns))

    @cached_property
    def fitted(self) -> P.FittedPreparation:
        return P.fitted_for(self.flows, self.flow_stamp)

    @cached_property
    def test_rows(self) -> DataFrame:
        """Prepared test flows: by the vocabulary and statistics stored with the saved models, where there
        are any, else by those of the folder's training flows."""
        stored = f"{(self.models_folder or self.folder).rstrip('/')}/vocabulary.parquet"
        if not path_exists(self.spark, stored):
            return self.split("test")
        vocabulary = P.Vocabulary.collect(self.read_models("vocabulary"))
        statistics = P.ScalingStats.from_frame(self.read_models("statistics"))
        return P.standardized_flows(self.flows.where(F.col(S.SOURCE) == S.TEST_SRC), vocabulary, statistics)

    def split(self, name: str) -> DataFrame:
        return self.prepared.prepared.where(F.col("split") == name)

    @cached_property
    def meta(self) -> DataFrame:
        return self.read_models("model_meta")

    @cached_property
    def weights(self) -> DataFrame:
        return self.read_models("model_weights")

    @cached_property
    def model_features(self) -> DataFrame:
        return self.read_models("model_features")

    @cached_property
    def catalog_stamp(self) -> tuple:
        return tuple(file_stamp(self.spark, f"{(self.models_folder or self.folder).rstrip('/')}/{n}.parquet")
                     for n in ("model_meta", "model_weights", "model_features"))

    @cached_property
    def catalog_check(self) -> DataFrame:
        return C.check_catalog(self.meta, self.weights, self.model_features, list(S.FEATURES))

    @cached_property
    def valid_ids(self) -> list[int]:
        key = ("valid", self.catalog_stamp)
        if key not in _CATALOG_CACHE:
            _CATALOG_CACHE[key] = C.valid_model_ids(self.catalog_check)
        return _CATALOG_CACHE[key]

    @cached_property
    def models(self) -> dict:
        """Validated models, loaded once per catalog version (model-sized, not data-sized)."""
        key = ("models", self.catalog_stamp)
        if key not in _CATALOG_CACHE:
            _CATALOG_CACHE[key] = C.load_models(self.meta, self.weights, self.model_features, self.valid_ids)
        return _CATALOG_CACHE[key]

    def detector_models(self) -> dict:
        return {k: v for k, v in self.models.items() if v.network.has_detectors}

    @cached_property
    def scored(self) -> DataFrame:
        return self.read("scored_rows")

    @cached_property
    def activations(self) -> DataFrame:
        return self.read("activations")
