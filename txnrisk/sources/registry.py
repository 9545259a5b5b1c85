"""Model registry backed by three small tables: model versions, trees and aliases."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnrisk.columns import MODEL_INPUTS
from txnrisk.operators.boosting import FittedModel
from txnrisk.operators.ensemble import TreeNode, TreeEnsemble
from txnrisk.runtime import collect_small, create_local_df
from txnrisk.sources.feature_store import TRANSACTION_LOOKUPS, FeatureLookup
from txnrisk.sources.inputs import SCHEMAS, input_path, read_input
from txnrisk.sources.tables import Namespace, TableSpec

CHAMPION = "champion"
CHALLENGER = "challenger"

VERSIONS = "model_versions"
ALIASES = "model_aliases"
TREES = "model_trees"

# Models registered here have extra metadata columns, which read as null for an imported registry.
STORED_SCHEMAS = {
    VERSIONS: f"""{SCHEMAS[VERSIONS]}, class_weight double, metrics map<string, double>,
        category_codes map<string, array<string>>, lookups array<struct<table string, key string>>,
        settings map<string, double>""",
    ALIASES: f"{SCHEMAS[ALIASES]}, metrics map<string, double>",
    TREES: SCHEMAS[TREES],
}


class Models:
    """A read-only view of a registry. Metadata is cached, so create a new instance after the registry changes."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def of_inputs(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create a registry view over the input tables in `data_dir`."""
        return cls(partial(read_input, spark, data_dir))

    @cached_property
    def versions(self) -> dict[int, Row]:
        """Model records keyed by version, in creation order."""
        records = collect_small(self.read(VERSIONS).drop("remarks"))
        records.sort(key=lambda record: (record.created_at, record.model_version))
        return {record.model_version: record for record in records}

    @cached_property
    def alias_moves(self) -> list[Row]:
        """All alias changes, oldest first."""
        return sorted(
            collect_small(self.read(ALIASES)),
            key=lambda change: (change.set_at, change.change_id),
        )

    def moves_of(self, alias: str) -> list[Row]:
        """Return the change history of one alias, oldest first."""
        return [change for change in self.alias_moves if change.alias_name == alias]

    def resolve(self, alias: str) -> int | None:
        """Return the version an alias points to, or None if unset. After a rollback this is not the latest version."""
        changes = self.moves_of(alias)
        return changes[-1].model_version if changes else None

    @property
    def champion_version(self) -> int:
        """The production model version. Raises LookupError if the champion alias is not set."""
        version = self.resolve(CHAMPION)
        if version is None:
            raise LookupError("No model version holds the champion alias")
        return version

    def champion(self) -> TreeEnsemble:
        """Load the tree ensemble of the champion version."""
        return self.ensemble(self.champion_version)

    def ensemble(self, version: int) -> TreeEnsemble:
        """Load the tree ensemble of one version."""
        return self.ensembles([version])[version]

    def ensembles(self, versions: Collection[int]) -> dict[int, TreeEnsemble]:
        """Load the tree ensembles of several versions in a single scan."""
        trees_by_version = {version: [] for version in versions}
        trees_df = self.read(TREES).where(
            col("model_version").isin(list(trees_by_version))
        )
        # Collecting one array per field is several times faster than collecting an array of structs.
        node_arrays_df = trees_df.select(
            "tree_no",
            "tree_id",
            "model_version",
            *(f"nodes.{name}" for name in TreeNode._fields),
        )
        for _, _, version, *fields in sorted(collect_small(node_arrays_df)):
            trees_by_version[version].append(list(map(TreeNode, *fields)))
        missing = [version for version, trees in trees_by_version.items() if not trees]
        if missing:
            raise LookupError(f"No trees are stored for the model versions {missing}")
        return {
            version: TreeEnsemble(trees) for version, trees in trees_by_version.items()
        }

    def threshold(self, version: int) -> float | None:
        """Return a version's decision threshold (the minimum score that flags a transaction), or None if unset."""
        return self.versions[version].decision_threshold

    def lookups(self, version: int) -> Sequence[FeatureLookup]:
        """Return a version's feature lookups. Imported versions default to the transaction feature table."""
        stored_lookups = self.versions[version].asDict().get("lookups")
        return (
            [FeatureLookup(*lookup) for lookup in stored_lookups]
            if stored_lookups
            else TRANSACTION_LOOKUPS
        )

    def find_run(self, run_name: str) -> Row | None:
        """Return the version record registered by `run_name`, or None if there is none."""
        return next(
            (
                record
                for record in self.versions.values()
                if record.run_name == run_name
            ),
            None,
        )


class Registry:
    """The model registry for a namespace.

    Trees are written first, then the version record, then any alias pointing to it, so an interrupted job
    never leaves a champion that cannot be loaded.
    """

    def __init__(self, namespace: Namespace):
        self.spark = namespace.spark
        self._tables = {
            name: namespace.table(TableSpec(name)) for name in STORED_SCHEMAS
        }

    def import_from(self, data_dir: str) -> "Registry":
        """Initialize a new registry from the input tables in `data_dir`."""
        for name, table in self._tables.items():
            table.start_from(input_path(data_dir, name), STORED_SCHEMAS[name])
        return self

    def models(self) -> Models:
        """Return a fresh read-only view of the registry."""
        return Models(self._read)

    def register(
        self,
        model: FittedModel,
        run_name: str,
        threshold: float | None,
        metrics: Mapping[str, float | None],
        lookups: Sequence[FeatureLookup] = TRANSACTION_LOOKUPS,
    ) -> int:
        """Register a model and return its new version, or the existing version if `run_name` is already registered."""
        models = self.models()
        if (existing := models.find_run(run_name)) is not None:
            return existing.model_version
        version = max(models.versions, default=0) + 1
        first_tree_id = (self._read(TREES).agg(F.max("tree_id")).first()[0] or 0) + 1
        trees = [
            {
                "tree_id": first_tree_id + tree_no,
                "model_version": version,
                "tree_no": tree_no,
                "nodes": tree,
            }
            for tree_no, tree in enumerate(model.ensemble.trees)
        ]
        # An interrupted run may have left orphaned trees under this version.
        self._add(TREES, trees, keep=col("model_version") != version)
        params = model.params
        record = {
            "model_version": version,
            "run_name": run_name,
            "created_at": _utc_now(),
            "feature_order": list(MODEL_INPUTS),
            "decision_threshold": threshold,
            "params": {
                "n_estimators": params.n_trees,
                "learning_rate": params.learning_rate,
                "num_leaves": params.max_leaves,
            },
            "settings": params.recorded(),
            "class_weight": model.class_weight,
            "metrics": dict(metrics),
            "category_codes": dict(model.category_codes),
            "lookups": [asdict(lookup) for lookup in lookups],
        }
        self._add(VERSIONS, [record])
        return version

    def set_alias(
        self,
        alias: str,
        version: int,
        metrics: Mapping[str, float | None] | None = None,
    ) -> None:
        """Point an alias to a registered version, recording the metrics that justify the change."""
        models = self.models()
        if version not in models.versions:
            raise LookupError(f"Model version {version} is not registered")
        if models.resolve(alias) == version:
            return
        record = {
            "change_id": max(
                (change.change_id for change in models.alias_moves), default=0
            )
            + 1,
            "alias_name": alias,
            "model_version": version,
            # The new change must sort last even if an earlier writer's clock ran ahead.
            "set_at": max(
                [_utc_now(), *(change.set_at for change in models.alias_moves)]
            ),
            "metrics": dict(metrics or {}),
        }
        self._add(ALIASES, [record])

    def _read(self, name: str) -> DataFrame:
        table = self._tables[name]
        return (
            table.read()
            if table.exists()
            else create_local_df(self.spark, [], STORED_SCHEMAS[name])
        )

    def _add(
        self, name: str, records: Sequence[Mapping], keep: Column | None = None
    ) -> None:
        existing_df = self._read(name) if keep is None else self._read(name).where(keep)
        new_df = create_local_df(self.spark, records, STORED_SCHEMAS[name])
        self._tables[name].replace(existing_df.unionByName(new_df).coalesce(1))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
