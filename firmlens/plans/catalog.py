"""Jobs over one folder of registry tables, each returning its result as a DataFrame.

Every function takes ``(spark, folder)`` and reads the folder's tables (or stages Spark derives from
them), so its work grows with the registry. Stages shared between jobs come from the session's
``Registry`` and are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.ordering import with_position
from firmlens.operators import (
    cleaning, graph, history, identity, industry, landing, learn, ownership, panel, profile, profiling,
    similar_names, stakes,
)
from firmlens.plans import refresh
from firmlens.plans.registry import Registry
from firmlens.sources.tables import CHANGE_COLUMNS, FIRM_COLUMNS, RegistryTables
from firmlens.sources.text import delimited_line, read_packed_text, section

# The dictionary level used by first_keyword when none is given.
DEFAULT_KEYWORD_LEVEL = 1


def _reg(spark: SparkSession, folder: str) -> Registry:
    return Registry.open(spark, folder)


def _tables(spark: SparkSession, folder: str) -> RegistryTables:
    return RegistryTables(spark, folder)


# -- landing and cleaning ---------------------------------------------------------------------

def _validated(spark, folder, source: str):
    """The valid lines of one source, written as a table; rejected ones are written to the quarantine."""
    reg = _reg(spark, folder)
    quarantine_bad_lines(spark, folder)
    return reg.written(f"validated_{source}", lambda: cleaning.validate_lines(reg.tables.landing_lines, source))


def validate_firm_lines(spark, folder):
    """Baseinfo landing lines with exactly 20 fields, named."""
    return _validated(spark, folder, "baseinfo")


def validate_holding_lines(spark, folder):
    """Partner landing lines with exactly 6 fields, named."""
    return _validated(spark, folder, "partner")


def validate_change_lines(spark, folder):
    """Changeinfo landing lines with exactly 5 fields, named, date moved back into place."""
    return _validated(spark, folder, "changeinfo")


def validate_branch_lines(spark, folder):
    """Branches landing lines with exactly 2 fields, named."""
    return _validated(spark, folder, "branches")


def quarantine_bad_lines(spark, folder):
    """Landing lines that fail width validation, written as the quarantine table."""
    reg = _reg(spark, folder)
    return reg.written("quarantine", lambda: cleaning.quarantine_bad_lines(reg.tables.landing_lines))


def repair_change_columns(spark, folder, guarded: bool = False):
    """The change log with trailing dates rotated back into change_date."""
    return cleaning.repair_change_columns(_tables(spark, folder).change_log, guarded)


def repair_holding_columns(spark, folder):
    """Holdings with swapped amount and ratio put back."""
    return cleaning.repair_holding_columns(_tables(spark, folder).holdings)


def filter_valid_ids(spark, folder):
    """Firm rows whose company_id has 32 characters."""
    return cleaning.filter_valid_ids(_tables(spark, folder).firms)


def share_ratio(spark, folder):
    """Repaired holdings with both numeric readings of the ratio."""
    return cleaning.with_share_ratio(_reg(spark, folder).holdings_repaired())


def registration_years(spark, folder, lo: int = panel.FIRST_YEAR, hi: int = panel.LAST_YEAR):
    """Firms registered from ``lo`` to ``hi``, with the year."""
    firms = _tables(spark, folder).firms
    return cleaning.registration_years(firms, "founded", lo, hi).select(
        "company_id", "name", "founded", "year")


# -- identity ---------------------------------------------------------------------------------

def rename_events(spark, folder):
    return _reg(spark, folder).renames()


def former_names(spark, folder):
    return _reg(spark, folder).former_names()


def name_conflicts(spark, folder):
    return _reg(spark, folder).conflicts()


def conflict_counts(spark, folder):
    """Conflicting pairs per contested name, most contested first."""
    return profiling.ranked(identity.conflict_counts(_reg(spark, folder).renames()), "name")


def clean_aliases(spark, folder):
    return _reg(spark, folder).aliases()


def all_names(spark, folder):
    return _reg(spark, folder).names()


def build_name_map(spark, folder):
    """The name map, written as a stage table; the table name_map_report has the number of mapped names."""
    reg = _reg(spark, folder)
    names = reg.name_map()
    reg.report("name_map_report", {"mapped names": "name_map"})
    return names


def resolve_holding_keys(spark, folder):
    return _reg(spark, folder).resolved_holdings()


def resolve_change_keys(spark, folder):
    return _reg(spark, folder).resolved_changes()


def resolve_branch_keys(spark, folder):
    return _reg(spark, folder).resolved_branches()


def resolve_keys_lenient(spark, folder):
    reg = _reg(spark, folder)
    return identity.resolve_keys_lenient(reg.tables.holdings, reg.name_map())


def match_unresolved_keys(spark, folder):
    """For every company key that can't be resolved, the firm with the most similar name."""
    reg = _reg(spark, folder)
    tables = [reg.tables.holdings, reg.tables.change_log, reg.tables.branch_offices]
    keys = similar_names.unresolved_keys(tables, reg.names())
    return similar_names.match_unresolved_keys(keys, reg.name_map())


# -- industry ---------------------------------------------------------------------------------

def scope_phrases(spark, folder):
    return _reg(spark, folder).phrases()


def normalize_phrases(spark, folder):
    return industry.normalize_phrases(_reg(spark, folder).phrases())


def split_taxonomy(spark, folder):
    return industry.split_taxonomy(_tables(spark, folder).industry_codes)


def exact_dictionary(spark, folder):
    return _reg(spark, folder).exact()


def keyword_dictionary(spark, folder):
    return _reg(spark, folder).keywords()


def match_exact(spark, folder):
    reg = _reg(spark, folder)
    return industry.match_exact(reg.phrases(), reg.exact())


def match_keyword(spark, folder):
    reg = _reg(spark, folder)
    return industry.match_keyword(reg.phrases(), reg.keywords())


def classify_phrases(spark, folder):
    return _reg(spark, folder).classified()


def classify_scope(spark, folder):
    """Each firm's sorted distinct industry codes, written as a stage table.

    The table scope_report says how many phrases were matched exactly, by keyword and not at all.
    """
    reg = _reg(spark, folder)
    codes = reg.industries()
    reg.written("scope_report", lambda: industry.phrase_outcomes(reg.phrases(), reg.classified()))
    return codes


def unmatched_phrases(spark, folder):
    reg = _reg(spark, folder)
    return industry.unmatched_phrases(reg.phrases(), reg.keywords())


def first_keyword(spark, folder, level: int = DEFAULT_KEYWORD_LEVEL):
    reg = _reg(spark, folder)
    return industry.first_keyword(reg.phrases(), reg.tables.level_terms, level)


def ambiguous_keywords(spark, folder):
    return industry.ambiguous_keywords(_tables(spark, folder).industry_codes)


# -- profile ----------------------------------------------------------------------------------

def nest_shareholders(spark, folder):
    return _reg(spark, folder).shareholders()


def corporate_holdings(spark, folder):
    return _reg(spark, folder).corporate()


def investment_edges(spark, folder):
    return _reg(spark, folder).edges()


def nest_investees(spark, folder):
    return _reg(spark, folder).investees()


def filter_address_changes(spark, folder):
    return _reg(spark, folder).address_changes()


def nest_changes(spark, folder):
    return _reg(spark, folder).changes()


def company_profile(spark, folder):
    return _reg(spark, folder).profile()


def attach_branches(spark, folder):
    reg = _reg(spark, folder)
    return profile.attach_branches(reg.firms(), reg.resolved_branches())


def sort_profiles(spark, folder):
    """Profiles ordered by status (NULL first), id and the other firm columns."""
    reg = _reg(spark, folder)
    order = [F.col("status").asc_nulls_first(), F.col("company_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in FIRM_COLUMNS if c not in ("status", "company_id")]
    rows = reg.firms().select(*FIRM_COLUMNS)
    return with_position(rows, order).select("company_id", "name", "status", "position")


def flatten_profile(spark, folder):
    return _reg(spark, folder).wide()


def export_packed_profile(spark, folder):
    """Profiles as packed text lines, which are also written as text files."""
    reg = _reg(spark, folder)
    prof = reg.profile()
    line = F.concat_ws(
        ",",
        F.coalesce(F.col("company_id"), F.lit("")),
        F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in FIRM_COLUMNS[1:]]),
        section("shareholders", profile.SHAREHOLDER_FIELDS),
        section("investees", profile.INVESTEE_FIELDS),
        section("changes", profile.CHANGE_FIELDS),
        F.array_join(F.transform("industries", lambda c: F.coalesce(c, F.lit(""))), "\t"),
    )
    lines = reg.written("packed_lines", lambda: prof.select(line.alias("line")))
    lines.write.mode("overwrite").text(reg.path("packed_profile"))
    return lines


def read_packed_shareholders(spark, folder):
    """Nested shareholders written as packed id,payload lines and read back into nested rows."""
    reg = _reg(spark, folder)
    nested = reg.shareholders()
    line = F.concat(F.coalesce(F.col("company_id"), F.lit("")), F.lit(","),
                    section("shareholders", profile.SHAREHOLDER_FIELDS))
    path = reg.path("packed_shareholders")
    nested.select(line.alias("value")).write.mode("overwrite").text(path)
    return read_packed_text(spark, path, profile.SHAREHOLDER_FIELDS, key="company_id",
                            out="shareholders")


# -- ownership --------------------------------------------------------------------------------

def ownership_dictionary(spark, folder):
    return _reg(spark, folder).forms()


def classify_legal_form(spark, folder):
    return _reg(spark, folder).direct()


def unclassified_companies(spark, folder):
    return _reg(spark, folder).unclassified()


def holder_classes(spark, folder):
    return _reg(spark, folder).holder_classes()


def explode_holders(spark, folder):
    return _reg(spark, folder).slots()


def infer_subsidiary(spark, folder):
    return _reg(spark, folder).rule("subsidiary")


def infer_state_owned(spark, folder):
    return _reg(spark, folder).rule("state_owned")


def infer_foreign_or_joint(spark, folder):
    return _reg(spark, folder).rule("foreign_or_joint")


def infer_ownership(spark, folder):
    """One inferred class per unclassified firm; the table rule_report has the hits of each rule."""
    reg = _reg(spark, folder)
    classes = reg.inferred()
    reg.report("rule_report", {rule: f"rule_{rule}" for rule in ownership.RULES})
    return classes


def apply_inferred_class(spark, folder):
    return _reg(spark, folder).applied()


# -- panel ------------------------------------------------------------------------------------

def match_city(spark, folder):
    """Each wide row's city text matched to a dictionary city and tier."""
    reg = _reg(spark, folder)
    values = reg.wide().select("company_id", F.col("city").alias("value"))
    return panel.match_city(values, reg.tables.city_tiers, value_col="value").select(
        "company_id", "value", "city", "tier")


def industry_groups(spark, folder):
    return panel.industry_groups(_reg(spark, folder).wide())


def registration_counts_direct(spark, folder):
    return _reg(spark, folder).counts_direct()


def registration_counts_inferred(spark, folder):
    return _reg(spark, folder).counts_inferred()


def combined_counts(spark, folder):
    return _reg(spark, folder).combined()


def ownership_panel(spark, folder):
    """The sparse panel, written sorted by key together with the grid, the dense panel and stage counts."""
    reg = _reg(spark, folder)
    reg.dense()
    stage_counts(spark, folder)
    return reg.panel()


def dimension_grid(spark, folder):
    return _reg(spark, folder).grid()


def dense_panel(spark, folder):
    return _reg(spark, folder).dense()


def panel_totals(spark, folder):
    return panel.panel_totals(_reg(spark, folder).panel())


def sort_panel(spark, folder):
    dense = _reg(spark, folder).dense()
    return with_position(dense.select(*panel.PANEL_KEYS), list(panel.PANEL_KEYS))


def export_delimited_panel(spark, folder):
    """The dense panel as tab-separated lines in key order, written as text part files."""
    reg = _reg(spark, folder)
    columns = [*panel.PANEL_KEYS, "total", *[f"c{c}" for c in panel.CLASSES]]
    positioned = with_position(reg.dense(), list(panel.PANEL_KEYS)).select(
        delimited_line(columns).alias("line"), "position")
    positioned.orderBy("position").select(F.col("line").alias("value")) \
        .write.mode("overwrite").text(reg.path("panel_text"))
    return positioned


# -- reports ----------------------------------------------------------------------------------

def value_counts(spark, folder, column: str = "legal_form"):
    return profiling.value_counts(_tables(spark, folder).firms, column)


def group_size_histogram(spark, folder):
    return profiling.group_size_histogram(_reg(spark, folder).shareholders(), "shareholders")


def code_frequency(spark, folder):
    return profiling.code_frequency(_reg(spark, folder).industries())


def code_conflicts(spark, folder):
    """Firms whose declared industry code is not among the codes their scope classifies to."""
    reg = _reg(spark, folder)
    return profiling.code_conflicts(reg.firms(), reg.industries(), reg.tables.industry_codes)


def combination_frequency(spark, folder):
    return profiling.combination_frequency(_reg(spark, folder).industries())


def unmapped_labels(spark, folder):
    tables = _tables(spark, folder)
    counts = profiling.value_counts(tables.firms, "legal_form").select("value", "n")
    return profiling.unmapped_labels(counts, tables.form_classes)


def first_holder_coverage(spark, folder):
    reg = _reg(spark, folder)
    return profiling.first_holder_coverage(reg.unclassified(), reg.name_map())


def holder_coverage(spark, folder):
    reg = _reg(spark, folder)
    unclassified = reg.unclassified()
    return profiling.holder_coverage(unclassified, ownership.explode_holders(unclassified),
                                     reg.name_map())


def dictionary_coverage(spark, folder):
    reg = _reg(spark, folder)
    return profiling.dictionary_coverage(reg.firms(), reg.phrases(), reg.tables.level_terms)


def approx_distinct_holders_by_city(spark, folder):
    reg = _reg(spark, folder)
    matched = panel.match_city(reg.wide().select("company_id", "city"), reg.tables.city_tiers)
    return profiling.approx_distinct_holders(reg.shareholder_rows(), matched)


def approx_holder_count_quantiles(spark, folder):
    return profiling.approx_size_quantiles(_reg(spark, folder).shareholders(), "shareholders")


def approx_phrase_heavy_hitters(spark, folder):
    return profiling.heavy_hitters(_reg(spark, folder).phrases())


# Stages whose rows are counted, and where the registry observes them.
COUNTED_STAGES = {
    "name_map": "name_map",
    "firms_coded": "industries",
    "direct_classified": "direct_classified",
    "direct_in_range": "direct_in_range",
    "direct_exploded": "direct_exploded",
    "direct_groups": "counts_direct",
    "unclassified": "unclassified",
    "inferred_in_range": "inferred_in_range",
    "inferred_exploded": "inferred_exploded",
    "inferred_groups": "counts_inferred",
    **{f"rule_{rule}": f"rule_{rule}" for rule in ownership.RULES},
}


def stage_counts(spark, folder):
    """Rows at every stage of the identity, industry and panel flows, counted while the stages are written."""
    reg = _reg(spark, folder)
    reg.name_map(), reg.industries(), reg.counts_direct(), reg.counts_inferred()
    return reg.report("stage_counts", COUNTED_STAGES)


def active_firms_panel(spark, folder):
    """Firms entering, leaving and active per city, industry group and year."""
    reg = _reg(spark, folder)
    cities = panel.match_city(reg.firms().select("company_id", "city"), reg.tables.city_tiers)
    groups = panel.industry_groups(reg.industries(), "codes")
    return panel.active_firms(history.life_spans(reg.firms()), cities, groups)


def dictionary_suggestions(spark, folder):
    """An industry code for each scope phrase that the dictionaries miss, from what firms using it declare."""
    reg = _reg(spark, folder)
    missed = reg.phrases().join(reg.classified().select("phrase").distinct(), "phrase", "left_anti")
    return industry.suggest_codes(missed, reg.firms(), reg.tables.industry_codes)


def company_history(spark, folder):
    """Every firm's name and address over time, with the dates from and to which each was valid."""
    reg = _reg(spark, folder)
    changes = identity.resolve_keys(
        cleaning.repair_change_columns(reg.tables.change_log, guarded=True), reg.name_map())
    return history.company_history(changes, reg.firms(), {"name": reg.labels("rename"), "address": reg.labels("address")})


def city_investment_flows(spark, folder):
    """How many firms of one city hold shares in firms of another, by year."""
    reg = _reg(spark, folder)
    held = reg.written("corporate_holdings", lambda: identity.resolve_keys(reg.corporate(), reg.name_map()))
    links = identity.resolve_keys(held, reg.name_map(), key="holder_key", out="investor_id", split_hot=True)
    cities = panel.match_city(reg.firms().select("company_id", "city"), reg.tables.city_tiers)
    return panel.investment_flows(links, cities)


# -- ownership graph --------------------------------------------------------------------------

def ultimate_controller(spark, folder):
    """Each firm's ultimate controlling firm through majority corporate shareholders."""
    registry = _reg(spark, folder)
    holdings = registry.resolved_holdings()
    return graph.ultimate_controller(registry.links(), holdings)


def ownership_groups(spark, folder):
    """Firms connected through corporate shareholdings, grouped under their smallest id."""
    return graph.ownership_groups(_reg(spark, folder).links())


def indirect_stakes(spark, folder):
    """Effective stake of each holding firm in each firm it reaches through holdings."""
    return graph.indirect_stakes(_reg(spark, folder).links())


def integrated_ownership(spark, folder):
    """Each firm's total stake in every other firm, direct and through all chains of holdings."""
    reg = _reg(spark, folder)
    return stakes.integrated_ownership(reg.stakes(), reg.circles())


def circular_holdings(spark, folder):
    """Firms that own each other in a circle, and how much of each the circle holds."""
    reg = _reg(spark, folder)
    return stakes.circular_holdings(reg.stakes(), reg.circles())


def final_owners(spark, folder):
    """The persons and other holders at the top who finally own each firm, with their shares."""
    reg = _reg(spark, folder)
    return stakes.final_owners(reg.stakes(), reg.circles())


# -- landed batches ---------------------------------------------------------------------------

def merge_landed_changes(spark, folder):
    """The stored resolved change table with the validated landed change lines merged in.

    The table is created from the resolved change log on first use; merging is insert-only, so a
    re-run or a re-delivered batch adds nothing.
    """
    reg = _reg(spark, folder)
    path = reg.path("change_table")
    landed = cleaning.validate_lines(reg.tables.landing_lines, "changeinfo").select(
        *CHANGE_COLUMNS)
    landing.merge_into(spark, path, reg.resolved_changes())
    return landing.merge_into(spark, path, identity.resolve_keys(landed, reg.name_map()))


def upsert_landed_firms(spark, folder):
    """The stored firm table with each landed id replaced by its latest landed record."""
    reg = _reg(spark, folder)
    landed = cleaning.validate_lines(reg.tables.landing_lines, "baseinfo")
    return landing.upsert_into(spark, reg.path("firm_table"), landed, reg.firms()).select(
        *FIRM_COLUMNS)


# -- learned classifier -----------------------------------------------------------------------

def learned_industry_classifier(spark, folder):
    """Predicted industry codes for firms without a declared one, and for held-out ids."""
    reg = _reg(spark, folder)
    reg.classified()
    # Models hold on to their session, and one that has observed row counts can't be sent to tasks.
    own = spark.newSession()
    tables = RegistryTables(own, folder)
    return reg.written("industry_predictions", lambda: learn.predict_industry(
        tables.firms, own.read.parquet(reg.path("classified")), tables.industry_codes))


def learned_industry_accuracy(spark, folder):
    """Accuracy of the learned classifier on the held-out ids."""
    reg = _reg(spark, folder)
    predictions = learned_industry_classifier(spark, folder)
    return learn.held_out_accuracy(predictions, reg.firms(), reg.tables.industry_codes)


def daily_registry_refresh(spark, folder):
    """One scheduled run from landed lines to the panel; one row per written stage table."""
    return refresh.run_refresh(spark, folder)


def resolve_holdings_by_date(spark, folder):
    """Every holding with the firm that bore the stated name on the holding's date."""
    reg = _reg(spark, folder)
    names = reg.written("company_history", lambda: company_history(spark, folder)).filter(
        (F.col("attribute") == "name") & (F.char_length("company_id") == 32))
    return history.resolve_by_date(reg.holdings_repaired(), names, reg.name_map())


def firm_survival(spark, folder):
    """The share of firms still active at each age, by ownership class and industry group."""
    reg = _reg(spark, folder)
    classes = reg.direct().select("company_id", "class").unionByName(reg.applied().select("company_id", "class"))
    return history.survival(history.life_spans(reg.firms()), classes, panel.industry_groups(reg.industries(), "codes"))
