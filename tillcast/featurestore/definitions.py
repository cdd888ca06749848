"""Feature store definitions: feature views, on-demand views and feature services."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import read_location


@dataclass(frozen=True)
class FeatureView:
    """Typed features of an entity, backed by a table that may hold multiple versions per key.

    A version is valid from its ``time_field`` until it is superseded or its ``lifetime`` (TTL)
    expires. Versions with equal timestamps are ordered by ``tie_breakers``, the last of which
    identifies pushed rows. ``one_row_per_key`` declares that each key has a single version,
    which reduces point-in-time retrieval to a plain join.
    """

    name: str
    source: str
    key: str
    time_field: str
    lifetime: timedelta
    fields: Mapping[str, str]
    tie_breakers: Sequence[str] = ()
    one_row_per_key: bool = False

    @property
    def ranking(self) -> list[str]:
        return [self.time_field, *self.tie_breakers]

    @property
    def features(self) -> list[str]:
        """All retrievable columns: the version ordering columns and the declared fields."""
        return [*self.ranking, *self.fields]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.conform(read_location(spark, self.source))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the view's columns case-insensitively and cast fields to their declared types."""
        source_columns = {name.lower(): name for name in df.columns}
        if missing := [
            name
            for name in (self.key, *self.features)
            if name.lower() not in source_columns
        ]:
            raise ValueError(
                f"The source of feature view {self.name!r} lacks the columns {', '.join(missing)}"
            )
        return df.selectExpr(
            *(
                f"`{source_columns[name.lower()]}` AS `{name}`"
                for name in (self.key, *self.ranking)
            ),
            *(
                f"cast(`{source_columns[name.lower()]}` AS {data_type}) AS `{name}`"
                for name, data_type in self.fields.items()
            ),
        )


@dataclass(frozen=True)
class OnDemandView:
    """Features computed at retrieval time from stored features and request columns.

    ``inputs`` use the ``view:feature`` format and are referenced in the SQL ``expressions`` as
    ``view__feature``.
    """

    name: str
    inputs: Sequence[str]
    expressions: Mapping[str, str]

    @property
    def features(self) -> list[str]:
        return list(self.expressions)


@dataclass(frozen=True)
class FeatureService:
    """A named list of ``view:feature`` references, such as the inputs of one model."""

    name: str
    features: Sequence[str]


Definition = FeatureView | OnDemandView | FeatureService


class Feature(NamedTuple):
    view: str
    name: str

    @property
    def full_name(self) -> str:
        return f"{self.view}__{self.name}"


class FeatureCatalog:
    """Registry of definitions keyed by name. Dependencies must be added first."""

    def __init__(self, definitions: Iterable[Definition] = ()):
        self._definitions: dict[str, Definition] = {}
        for definition in definitions:
            self.add(definition)

    def __len__(self) -> int:
        return len(self._definitions)

    def add(self, definition: Definition) -> bool:
        """Add a definition and return whether it was new; reject conflicting redefinitions."""
        if existing := self._definitions.get(definition.name):
            if to_document(existing) != to_document(definition):
                raise ValueError(f"{definition.name!r} is already defined differently")
            return False
        if isinstance(definition, FeatureService):
            self.resolve(definition.features)
        if isinstance(definition, OnDemandView):
            for feature in self.resolve(definition.inputs):
                self.stored_view(feature.view)
        self._definitions[definition.name] = definition
        return True

    def view(self, name: str) -> FeatureView | OnDemandView:
        return self._find(name, FeatureView | OnDemandView, "feature view")

    def stored_view(self, name: str) -> FeatureView:
        return self._find(name, FeatureView, "stored feature view")

    def resolve(self, feature_refs: str | Sequence[str]) -> list[Feature]:
        """Resolve a service name or a list of ``view:feature`` references to distinct features."""
        if isinstance(feature_refs, str):
            feature_refs = self._find(
                feature_refs, FeatureService, "feature service"
            ).features
        features = []
        for ref in feature_refs:
            view, _, name = ref.partition(":")
            declared_names = {
                feature.lower(): feature for feature in self.view(view).features
            }
            if name.lower() not in declared_names:
                raise LookupError(f"Feature view {view!r} has no feature {name!r}")
            features.append(Feature(view, declared_names[name.lower()]))
        return list(dict.fromkeys(features))

    def _find(self, name: str, expected_type, description: str):
        definition = self._definitions.get(name)
        if not isinstance(definition, expected_type):
            raise LookupError(f"Unknown {description} {name!r}")
        return definition


def to_document(definition: Definition) -> dict:
    """Serialize a definition to a JSON-compatible dict."""
    document = {"kind": type(definition).__name__}
    for name, value in asdict(definition).items():
        document[name] = list(value) if isinstance(value, tuple) else value
    if isinstance(definition, FeatureView):
        document["lifetime"] = definition.lifetime.total_seconds()
    return document


def from_document(document: Mapping) -> Definition:
    kwargs = dict(document)
    definition_types = {
        cls.__name__: cls for cls in (FeatureView, OnDemandView, FeatureService)
    }
    if "lifetime" in kwargs:
        kwargs["lifetime"] = timedelta(seconds=kwargs["lifetime"])
    return definition_types[kwargs.pop("kind")](**kwargs)
