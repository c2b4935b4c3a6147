"""The registry's stages, composed from the operators and materialized where they are reused.

A ``Registry`` wraps one folder of input tables. Each stage is a lazy DataFrame; the stages that
many others read (the name map, resolved child tables, nested tables, the profile, counts and
panels) are written once as Parquet into a fresh folder inside the session's shared checkpoint
folder and read back. That cuts long lineages, lets a lost executor recompute from the written
table instead of from the raw extracts, and gives every job the same stage tables.

Row counts are observed while the stages are written; reports take them from there.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators import cleaning, graph, identity, industry, ownership, panel, profile, stakes
from firmlens.functions.observed import RowCounts
from firmlens.session import ensure_checkpoint_dir, local_path, materialize, new_work_folder
from firmlens.sources.tables import TABLES, RegistryTables

# Company ids are random digits, which Parquet's usual codec, snappy, can't make any smaller.
STAGE_COMPRESSION = "zstd"

_OPEN: dict[tuple[str, str], "Registry"] = {}
_LOCK = threading.Lock()


def _fingerprint(folder: str) -> str:
    """Modification times of the input tables, so a changed folder is not served stale stages."""
    path = local_path(folder)
    if path is None:
        return ""
    stamps = []
    for name in TABLES:
        candidate = os.path.join(path, f"{name}.parquet")
        stamps.append(str(os.path.getmtime(candidate)) if os.path.exists(candidate) else "-")
    return ",".join(stamps)


class Registry:
    """Stage tables of one input folder, built lazily and written at most once per session."""

    def __init__(self, spark: SparkSession, folder: str, work: str | None = None,
                 overrides: dict[str, str] | None = None, changes_repaired: bool = False):
        """``changes_repaired`` says the change table already has the date-position repair."""
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = folder
        self.tables = RegistryTables(spark, folder, overrides)
        self.changes_already_repaired = changes_repaired
        self.work = work or new_work_folder(spark, "stages")
        self._stages: dict[str, DataFrame] = {}
        self._written_names: list[str] = []
        self.rows = RowCounts()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Registry":
        """The session's registry for ``folder``; stage tables are shared by all jobs of a session."""
        key = (spark.sparkContext.applicationId, os.path.abspath(folder) + "|" + _fingerprint(folder))
        with _LOCK:
            registry = _OPEN.get(key)
            if registry is None or registry.spark is not spark:
                registry = cls(spark, folder)
                _OPEN[key] = registry
            return registry

    # -- plumbing -----------------------------------------------------------------------------

    def _lazy(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = build()
        return self._stages[name]

    def _written(self, name: str, build, order: list[str] | None = None, watch: bool = True) -> DataFrame:
        """Write the stage once (sorted when ``order`` is given) and serve the written table.

        Its rows are counted with ``watch``, which plans that hold a learned model don't allow.
        """
        if name not in self._stages:
            df = build()
            if order:
                df = df.orderBy(*order)
            path = self.path(name)
            (self.rows.watch(name, df) if watch else df).write.mode("overwrite").parquet(path, compression=STAGE_COMPRESSION)
            self._stages[name] = self.spark.read.parquet(path)
            self._written_names.append(name)
        return self._stages[name]

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a job's own result as a stage table once and serve it from there."""
        return self._written(name, build, watch=False)

    def report(self, name: str, stages: dict[str, str]) -> DataFrame:
        """A written table (stage, n) of observed row counts; ``stages`` maps its labels to what was watched."""
        return self._written(name, lambda: self.spark.createDataFrame(
            [(label, self.rows[watched]) for label, watched in stages.items()], "stage string, n bigint").coalesce(1))

    def written_stages(self) -> dict[str, str]:
        """Name and path of every stage table written so far."""
        return {name: self.path(name) for name in self._written_names}

    # -- raw tables, repaired -----------------------------------------------------------------

    def firms(self) -> DataFrame:
        return self.tables.firms

    def changes_repaired(self) -> DataFrame:
        if self.changes_already_repaired:
            return self.tables.change_log
        return self._lazy("changes_repaired",
                          lambda: cleaning.repair_change_columns(self.tables.change_log))

    def holdings_repaired(self) -> DataFrame:
        return self._lazy("holdings_repaired",
                          lambda: cleaning.repair_holding_columns(self.tables.holdings))

    def labels(self, list_name: str) -> DataFrame:
        return identity.list_labels(self.tables.type_lists, list_name)

    # -- identity -----------------------------------------------------------------------------

    def renames(self) -> DataFrame:
        return self._lazy("renames", lambda: identity.rename_events(
            self.changes_repaired(), self.labels("rename")))

    def former_names(self) -> DataFrame:
        return self._lazy("former_names", lambda: identity.former_names(self.renames()))

    def conflicts(self) -> DataFrame:
        return self._lazy("conflicts", lambda: identity.name_conflicts(self.renames()))

    def aliases(self) -> DataFrame:
        return self._lazy("aliases", lambda: identity.clean_aliases(
            self.former_names(), self.renames()))

    def names(self) -> DataFrame:
        return self._lazy("names", lambda: identity.all_names(self.firms(), self.aliases()))

    def name_map(self) -> DataFrame:
        return self._written("name_map", lambda: identity.build_name_map(self.names()))

    def resolved_holdings(self) -> DataFrame:
        """Written with each firm's holdings together, so that they are mostly nested before a shuffle."""
        return self._written("resolved_holdings", lambda: identity.resolve_keys(
            self.tables.holdings, self.name_map(), by_id=True))

    def resolved_changes(self) -> DataFrame:
        return self._written("resolved_changes", lambda: identity.resolve_keys(
            self.changes_repaired(), self.name_map()))

    def resolved_branches(self) -> DataFrame:
        return self._written("resolved_branches", lambda: identity.resolve_keys(
            self.tables.branch_offices, self.name_map()))

    # -- industry -----------------------------------------------------------------------------

    def phrases(self) -> DataFrame:
        return self._lazy("phrases", lambda: industry.scope_phrases(self.firms()))

    def exact(self) -> DataFrame:
        return self._lazy("exact", lambda: industry.exact_dictionary(self.tables.scope_terms))

    def keywords(self) -> DataFrame:
        return self._lazy("keywords", lambda: industry.keyword_dictionary(self.tables.scope_terms))

    def classified(self) -> DataFrame:
        return self._written("classified", lambda: industry.classify_phrases(
            self.phrases(), self.exact(), self.keywords()))

    def industries(self) -> DataFrame:
        return self._written("industries", lambda: industry.company_industries(self.classified()))

    # -- profile ------------------------------------------------------------------------------

    def shareholder_rows(self) -> DataFrame:
        """Resolved holdings with the amount/ratio repair applied."""
        return self._lazy("shareholder_rows", lambda: cleaning.repair_holding_columns(
            self.resolved_holdings()))

    def shareholders(self) -> DataFrame:
        """Each firm's list of shareholders.

        Unless resolved holdings are written already, one shuffle drops repeated ones and nests the rest.
        """
        def rows() -> DataFrame:
            if "resolved_holdings" in self._stages:
                return self.shareholder_rows()
            return cleaning.repair_holding_columns(
                identity.resolve_keys(self.tables.holdings, self.name_map(), by_id=True))

        return self._written("shareholders", lambda: profile.nest_shareholders(rows()))

    def corporate(self) -> DataFrame:
        return self._lazy("corporate", lambda: profile.corporate_holdings(
            self.holdings_repaired(), self.labels("holder")))

    def edges(self) -> DataFrame:
        return self._lazy("edges", lambda: profile.investment_edges(
            self.corporate(), self.firms(), self.name_map()))

    def investees(self) -> DataFrame:
        return self._written("investees", lambda: profile.nest_investees(self.edges()))

    def address_changes(self) -> DataFrame:
        return self._lazy("address_changes", lambda: profile.filter_changes(
            self.resolved_changes(), self.labels("address")))

    def changes(self) -> DataFrame:
        return self._written("changes", lambda: profile.nest_changes(self.address_changes()))

    def profile(self) -> DataFrame:
        return self._written("profile", lambda: profile.company_profile(
            self.firms(), self.shareholders(), self.investees(), self.changes(),
            self.industries()))

    def wide(self) -> DataFrame:
        """The panel's rows, from shareholders and codes alone: a large investor's list is never built."""
        return self._lazy("wide", lambda: profile.flatten_profile(
            self.firms(), self.shareholders(), self.industries()))

    # -- ownership ----------------------------------------------------------------------------

    def owned(self) -> DataFrame:
        """The wide rows, written: classes and holder rules read them many times."""
        return self._lazy("owned", lambda: materialize(self.wide(), "wide"))

    def links(self) -> DataFrame:
        """Holdings between two resolved companies, with the repaired ratio text.

        Unless resolved holdings are written already, only the columns that links need are resolved.
        """
        def rows() -> DataFrame:
            if "resolved_holdings" in self._stages:
                return self.shareholder_rows()
            needed = self.holdings_repaired().select("company_key", "holder_key", "ratio")
            return materialize(identity.resolve_keys(needed, self.name_map()), "held")

        return self._written("links", lambda: graph.holder_links(rows(), self.name_map()))

    def stakes(self) -> DataFrame:
        """Every holder's direct stake in each firm, from all holdings and the groups' own reports."""
        return self._written("stakes", lambda: stakes.direct_stakes(
            self.tables.holdings.unionByName(self.tables.group_holdings), self.name_map()))

    def circles(self) -> DataFrame:
        return self._written("circles", lambda: stakes.firm_circles(self.stakes()))

    def forms(self) -> DataFrame:
        return self._lazy("forms", lambda: ownership.ownership_dictionary(
            self.tables.form_classes))

    def direct(self) -> DataFrame:
        return self._lazy("direct", lambda: ownership.classify_legal_form(self.owned(), self.forms()))

    def unclassified(self) -> DataFrame:
        return self._lazy("unclassified", lambda: ownership.unclassified_companies(
            self.owned(), self.forms()))

    def holder_classes(self) -> DataFrame:
        return self._lazy("holder_classes", lambda: ownership.holder_classes(
            self.owned(), self.forms()))

    def slots(self) -> DataFrame:
        return self._lazy("slots", lambda: ownership.explode_holders(self.wide()))

    def candidates(self) -> DataFrame:
        return self._lazy("candidates", lambda: materialize(ownership.candidates(self.unclassified()), "candidates"))

    def rule(self, name: str) -> DataFrame:
        builders = {
            "subsidiary": lambda: ownership.infer_subsidiary(
                self.candidates(), self.holder_classes()),
            "state_owned": lambda: ownership.infer_state_owned(
                self.candidates(), self.holder_classes()),
            "foreign_or_joint": lambda: ownership.infer_foreign_or_joint(
                self.candidates(), ownership.explode_holders(self.candidates()),
                self.holder_classes()),
        }
        return self._written(f"rule_{name}", builders[name])

    def inferred(self) -> DataFrame:
        return self._written("inferred", lambda: ownership.infer_ownership(
            *[self.rule(r) for r in ownership.RULES]))

    def applied(self) -> DataFrame:
        return self._lazy("applied", lambda: ownership.apply_inferred_class(
            self.unclassified(), self.inferred()))

    # -- panel --------------------------------------------------------------------------------

    def _counts(self, kind: str, rows: DataFrame) -> DataFrame:
        return panel.registration_counts(rows, self.tables.city_tiers,
                                         watch=lambda step, df: self.rows.watch(f"{kind}_{step}", df))

    def counts_direct(self) -> DataFrame:
        return self._written("counts_direct", lambda: self._counts(
            "direct", self.rows.watch("direct_classified", self.direct())))

    def counts_inferred(self) -> DataFrame:
        return self._written("counts_inferred", lambda: self._counts("inferred", ownership.apply_inferred_class(
            self.rows.watch("unclassified", self.unclassified()), self.inferred())))

    def combined(self) -> DataFrame:
        return self._lazy("combined", lambda: panel.combined_counts(
            self.counts_direct(), self.counts_inferred()))

    def panel(self) -> DataFrame:
        return self._written("panel", lambda: panel.ownership_panel(self.combined()),
                             order=list(panel.PANEL_KEYS))

    def grid(self) -> DataFrame:
        return self._written("grid", lambda: panel.dimension_grid(
            self.tables.city_tiers, self.tables.industry_codes), order=list(panel.PANEL_KEYS))

    def dense(self) -> DataFrame:
        return self._written("dense_panel", lambda: panel.dense_panel(self.panel(), self.grid()),
                             order=list(panel.PANEL_KEYS))
