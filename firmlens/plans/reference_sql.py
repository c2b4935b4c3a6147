"""Reference SQL for the jobs in ``catalog``, in DuckDB's dialect.

Each constant states what one job returns, over views named after the input tables. The tests run
it with DuckDB on the same Parquet files and compare the multiset of rows with the Spark job's
result. The SQL is written from the job's definition, not from the Spark code, and shares only the
common stages below (repaired changes, name map, phrases, profile, wide rows).
"""

from __future__ import annotations

DASHED_DATE = r"^ *-?\p{Nd}+- *-?\p{Nd}+- *-?\p{Nd}+"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PHRASE_NOISE = r"（[^）]*）|\([^)]*\)|和|及"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def rank_ratio_sql(col: str) -> str:
    return (f"coalesce(TRY_CAST(nullif(regexp_extract({col}, '([0-9]+(\\.[0-9]+)?)', 1), '') "
            f"AS DECIMAL(18,6)), 0::DECIMAL(18,6))")


def pct_ratio_sql(col: str) -> str:
    text = f"trim(split_part({col}, '%', 1), ' ')"
    return (f"coalesce(CASE WHEN regexp_matches({text}, '{PLAIN_DECIMAL}') "
            f"THEN TRY_CAST({text} AS DECIMAL(18,6)) END, 0::DECIMAL(18,6))")


def year_sql(col: str) -> str:
    head = f"regexp_split_to_array({col}, '[/-]')[1]"
    return f"(CASE WHEN regexp_matches({head}, '^[0-9]+\\z') THEN TRY_CAST({head} AS INTEGER) END)"


def resolve_sql(table: str, others: str) -> str:
    """Strict key resolution of ``table.company_key`` through name_map, deduplicated."""
    key = "CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE t.company_key END"
    cols = ", ".join(f"t.{c}" for c in others.split(", "))
    return (f"SELECT DISTINCT {key} AS company_id, {cols} FROM {table} t "
            f"LEFT JOIN name_map m ON t.company_key = m.name WHERE length({key}) = 32")


CHANGES_REPAIRED = f"""changes_repaired AS (
  SELECT company_key, change_type,
         CASE WHEN d THEN change_date ELSE "after" END AS change_date,
         CASE WHEN d THEN "before" ELSE change_date END AS "before",
         CASE WHEN d THEN "after" ELSE "before" END AS "after"
  FROM (SELECT *, coalesce(regexp_matches(change_date, '{DASHED_DATE}'), false) AS d
        FROM change_log))"""

HOLDINGS_REPAIRED = """holdings_repaired AS (
  SELECT company_key, holder_key, holder_type,
         CASE WHEN s THEN ratio ELSE amount END AS amount, holding_date,
         CASE WHEN s THEN amount ELSE ratio END AS ratio
  FROM (SELECT *, coalesce(contains(amount, '%'), false) AS s FROM holdings))"""

RENAMES = """renames AS (
  SELECT company_key AS company_id, "before", "after" FROM changes_repaired
  WHERE length(company_key) = 32
    AND change_type IN (SELECT label FROM type_lists WHERE list_name = 'rename'))"""

FORMER = """former AS (SELECT DISTINCT company_id, "before" AS name FROM renames)"""

CONFLICTS = """conflicts AS (
  SELECT DISTINCT a."after" AS name, a.company_id AS taker_id, b.company_id AS former_id
  FROM renames a JOIN renames b ON a."after" = b."before"
  WHERE a.company_id <> b.company_id)"""

ALIASES = """aliases AS (
  SELECT DISTINCT company_id, name FROM former f
  WHERE NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.name = f.name))"""

NAMES = """names AS (
  SELECT DISTINCT company_id, name FROM (
    SELECT company_id, name FROM firms UNION ALL SELECT company_id, name FROM aliases))"""

NAME_MAP_CTE = """name_map AS (
  SELECT name, min(company_id) AS company_id FROM names GROUP BY name
  HAVING count(DISTINCT company_id) = 1)"""

IDENTITY = [CHANGES_REPAIRED, RENAMES, FORMER, CONFLICTS, ALIASES, NAMES, NAME_MAP_CTE]

RESOLVED_HOLDINGS = ("resolved_holdings AS ("
                     + resolve_sql("holdings", "holder_key, holder_type, amount, holding_date, ratio")
                     + ")")
RESOLVED_CHANGES = ("resolved_changes AS ("
                    + resolve_sql("changes_repaired", 'change_type, change_date, "before", "after"')
                    + ")")
RESOLVED_BRANCHES = ("resolved_branches AS ("
                     + resolve_sql("branch_offices", "branch_name") + ")")

PHRASES = """phrases AS (
  SELECT company_id, piece, phrase FROM (
    SELECT company_id, unnest(string_split(scope, '；')) AS phrase,
           unnest(range(1, len(string_split(scope, '；')) + 1))::INTEGER AS piece
    FROM firms WHERE scope IS NOT NULL)
  WHERE phrase NOT IN ('', '-'))"""

EXACT = """exact AS (
  SELECT DISTINCT code, term FROM (
    SELECT code, unnest(regexp_split_to_array(terms, '[。，；：\t 　]')) AS term
    FROM scope_terms WHERE kind = 'exact' AND length(code) IN (2, 3, 4))
  WHERE length(term) >= 2 AND term <> '制造')"""

KEYWORDS = """keywords AS (
  SELECT DISTINCT code, term FROM (
    SELECT code, unnest(string_split(terms, ',')) AS term
    FROM scope_terms WHERE kind = 'keyword' AND length(code) IN (2, 3, 4))
  WHERE term <> '')"""

EXACT_BEST = """exact_best AS (
  SELECT term, code FROM (
    SELECT term, code, row_number() OVER (PARTITION BY term ORDER BY length(code) DESC, code) AS rn
    FROM exact) WHERE rn = 1)"""

KEYWORD_BEST = f"""keyword_best AS (
  SELECT phrase, code FROM (
    SELECT d.phrase, k.code, row_number() OVER (
             PARTITION BY d.phrase ORDER BY length(k.code) DESC, length(k.term) DESC, k.code) AS rn
    FROM (SELECT DISTINCT phrase FROM phrases) d
    JOIN keywords k ON contains(regexp_replace(d.phrase, '{PHRASE_NOISE}', '', 'g'), k.term))
  WHERE rn = 1)"""

CLASSIFIED = """classified AS (
  SELECT p.company_id, p.piece, p.phrase, coalesce(e.code, k.code) AS code,
         CASE WHEN e.code IS NOT NULL THEN 'exact' ELSE 'keyword' END AS how
  FROM phrases p LEFT JOIN exact_best e ON p.phrase = e.term
  LEFT JOIN keyword_best k ON p.phrase = k.phrase
  WHERE coalesce(e.code, k.code) IS NOT NULL)"""

INDUSTRIES = """industries AS (
  SELECT company_id, list_sort(list_distinct(list(code))) AS codes FROM classified
  GROUP BY company_id)"""

INDUSTRY = [PHRASES, EXACT, KEYWORDS, EXACT_BEST, KEYWORD_BEST, CLASSIFIED, INDUSTRIES]

SHAREHOLDERS = f"""shareholders AS (
  SELECT company_id,
         list(struct_pack(holder_key, holder_type, amount, holding_date, ratio)
              ORDER BY {rank_ratio_sql('ratio')} DESC, holder_key NULLS FIRST,
                       holder_type NULLS FIRST, amount NULLS FIRST, holding_date NULLS FIRST,
                       ratio NULLS FIRST) AS shareholders
  FROM (SELECT company_id, holder_key, holder_type,
               CASE WHEN coalesce(contains(amount, '%'), false) THEN ratio ELSE amount END AS amount,
               holding_date,
               CASE WHEN coalesce(contains(amount, '%'), false) THEN amount ELSE ratio END AS ratio
        FROM resolved_holdings)
  GROUP BY company_id)"""

CORPORATE = """corporate AS (
  SELECT * FROM holdings_repaired
  WHERE holder_type NOT IN ('自然人股东', '自然人', '境内中国公民', '非农民自然人')
    AND holder_type IN (SELECT label FROM type_lists WHERE list_name = 'holder'))"""

EDGES = """edges AS (
  SELECT DISTINCT CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE d.holder_key END AS investor_id,
         d.amount, d.ratio, d.name, d.legal_rep, d.capital, d.founded, d.status, d.approved
  FROM (SELECT i.holder_key, i.amount, i.ratio, f.name, f.legal_rep, f.capital, f.founded,
               f.status, f.approved
        FROM (SELECT coalesce(m.company_id, c.company_key) AS investee, c.holder_key, c.amount,
                     c.ratio
              FROM corporate c LEFT JOIN name_map m ON c.company_key = m.name) i
        JOIN firms f ON i.investee = f.company_id) d
  LEFT JOIN name_map m ON d.holder_key = m.name
  WHERE length(CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE d.holder_key END) = 32)"""

INVESTEES = """investees AS (
  SELECT investor_id AS company_id,
         list(struct_pack(amount, ratio, name, legal_rep, capital, founded, status, approved)
              ORDER BY amount NULLS FIRST, ratio NULLS FIRST, name NULLS FIRST,
                       legal_rep NULLS FIRST, capital NULLS FIRST, founded NULLS FIRST,
                       status NULLS FIRST, approved NULLS FIRST) AS investees
  FROM edges GROUP BY investor_id)"""

ADDRESS_CHANGES = """address_changes AS (
  SELECT * FROM resolved_changes
  WHERE change_type IN (SELECT label FROM type_lists WHERE list_name = 'address'))"""

NESTED_CHANGES = """nested_changes AS (
  SELECT company_id,
         list(struct_pack(change_type, change_date, "before", "after")
              ORDER BY change_type NULLS FIRST, change_date NULLS FIRST, "before" NULLS FIRST,
                       "after" NULLS FIRST) AS changes
  FROM address_changes GROUP BY company_id)"""

PROFILE_CTE = """profile AS (
  SELECT f.*, coalesce(s.shareholders, []) AS shareholders,
         coalesce(i.investees, []) AS investees, coalesce(c.changes, []) AS changes,
         coalesce(n.codes, []) AS industries
  FROM firms f
  LEFT JOIN shareholders s ON f.company_id = s.company_id
  LEFT JOIN investees i ON f.company_id = i.company_id
  LEFT JOIN nested_changes c ON f.company_id = c.company_id
  LEFT JOIN industries n ON f.company_id = n.company_id)"""

WIDE = """wide AS (
  SELECT company_id, name, founded AS registered, legal_form, city,
         list_slice(industries, 1, 10) AS industries, len(shareholders)::INTEGER AS holder_count,
         list_slice(list_transform(shareholders, lambda x: x.holder_key), 1, 10) AS holders,
         shareholders[1].ratio AS top_ratio
  FROM profile)"""

PROFILE_STAGES = [*IDENTITY, HOLDINGS_REPAIRED, RESOLVED_HOLDINGS, RESOLVED_CHANGES, *INDUSTRY,
                  SHAREHOLDERS, CORPORATE, EDGES, INVESTEES, ADDRESS_CHANGES, NESTED_CHANGES,
                  PROFILE_CTE, WIDE]

FORMS = """forms AS (SELECT DISTINCT class::INTEGER AS class, legal_form FROM form_classes)"""

DIRECT = """direct AS (
  SELECT w.company_id, w.registered, w.city, w.industries, f.class
  FROM wide w JOIN forms f ON w.legal_form = f.legal_form WHERE f.class BETWEEN 1 AND 7)"""

UNCLASSIFIED = """unclassified AS (
  SELECT company_id, name, registered, city, industries, holder_count, holders, top_ratio
  FROM wide WHERE legal_form IN (SELECT legal_form FROM forms WHERE class = 8))"""

HOLDER_CLASSES = """holder_classes AS (
  SELECT w.name, p.class FROM wide w JOIN (
    SELECT legal_form, arg_min(class, CASE WHEN class = 8 THEN 0 ELSE class END) AS class
    FROM forms GROUP BY legal_form) p ON w.legal_form = p.legal_form)"""

CANDIDATES = """candidates AS (SELECT DISTINCT * FROM unclassified WHERE holder_count > 0)"""

SUBSIDIARY = """subsidiary AS (
  SELECT DISTINCT company_id, 5 AS class FROM candidates
  WHERE holder_count = 1
    AND holders[1] IN (SELECT name FROM holder_classes WHERE class BETWEEN 1 AND 6))"""

STATE_OWNED = f"""state_owned AS (
  SELECT DISTINCT company_id, 2 AS class FROM candidates
  WHERE {pct_ratio_sql('top_ratio')} > 50
    AND holders[1] IN (SELECT name FROM holder_classes WHERE class = 2))"""

FOREIGN_OR_JOINT = """foreign_or_joint AS (
  SELECT company_id, class FROM (
    SELECT company_id,
           CASE WHEN count_if(class = 1) = count(*) THEN 1
                WHEN count_if(class = 1) > 0 AND count_if(class BETWEEN 2 AND 7) > 0 THEN 4
           END AS class
    FROM (SELECT s.company_id, coalesce(h.class, 8) AS class
          FROM (SELECT company_id, unnest(holders) AS holder_key FROM candidates) s
          LEFT JOIN (SELECT DISTINCT name, class FROM holder_classes) h ON s.holder_key = h.name
          WHERE s.holder_key IS NOT NULL AND s.holder_key NOT IN ('', '-'))
    GROUP BY company_id)
  WHERE class IS NOT NULL)"""

INFERRED = """inferred AS (
  SELECT company_id, arg_min(class, rule)::INTEGER AS class FROM (
    SELECT company_id, class, 1 AS rule FROM subsidiary
    UNION ALL SELECT company_id, class, 2 FROM state_owned
    UNION ALL SELECT company_id, class, 3 FROM foreign_or_joint)
  GROUP BY company_id)"""

APPLIED = """applied AS (
  SELECT u.company_id, u.name, u.registered, u.city, u.industries,
         coalesce(i.class, 8)::INTEGER AS class
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY name NULLS FIRST,
                   registered NULLS FIRST, city NULLS FIRST, industries NULLS FIRST) AS rn
          FROM unclassified) WHERE rn = 1) u
  LEFT JOIN inferred i ON u.company_id = i.company_id)"""

OWNERSHIP_STAGES = [*PROFILE_STAGES, FORMS, DIRECT, UNCLASSIFIED, HOLDER_CLASSES, CANDIDATES,
                    SUBSIDIARY, STATE_OWNED, FOREIGN_OR_JOINT, INFERRED, APPLIED]


def counts_sql(name: str, rows: str) -> str:
    return f"""{name} AS (
  SELECT city, tier, left(code, 3) AS industry, year, class, count(*) AS n FROM (
    SELECT m.city, m.tier, r.year, r.class, unnest(r.industries) AS code FROM (
      SELECT *, {year_sql('registered')} AS year FROM {rows}) r
    JOIN city_best m ON r.city = m.value
    WHERE r.year BETWEEN 1940 AND 2017)
  WHERE length(code) IN (3, 4)
  GROUP BY ALL)"""


CITY_BEST = """city_best AS (
  SELECT value, city, tier FROM (
    SELECT v.value, d.city, d.tier, row_number() OVER (
             PARTITION BY v.value ORDER BY length(d.city), d.city, d.tier) AS rn
    FROM (SELECT DISTINCT city AS value FROM wide WHERE city IS NOT NULL AND city <> '') v
    JOIN (SELECT DISTINCT city, tier FROM city_tiers) d ON contains(d.city, v.value))
  WHERE rn = 1)"""

PANEL_CTE = """panel AS (
  SELECT city, tier, industry, year,
         (c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8)::BIGINT AS total,
         c1, c2, c3, c4, c5, c6, c7, c8 FROM (
    SELECT city, tier, industry, year,
           sum(CASE WHEN class = 1 THEN n ELSE 0 END)::BIGINT AS c1,
           sum(CASE WHEN class = 2 THEN n ELSE 0 END)::BIGINT AS c2,
           sum(CASE WHEN class = 3 THEN n ELSE 0 END)::BIGINT AS c3,
           sum(CASE WHEN class = 4 THEN n ELSE 0 END)::BIGINT AS c4,
           sum(CASE WHEN class = 5 THEN n ELSE 0 END)::BIGINT AS c5,
           sum(CASE WHEN class = 6 THEN n ELSE 0 END)::BIGINT AS c6,
           sum(CASE WHEN class = 7 THEN n ELSE 0 END)::BIGINT AS c7,
           sum(CASE WHEN class = 8 THEN n ELSE 0 END)::BIGINT AS c8
    FROM (SELECT * FROM counts_direct UNION ALL SELECT * FROM counts_inferred)
    GROUP BY city, tier, industry, year))"""

GRID = """grid AS (
  SELECT c.city, c.tier, g.industry, y.year::INTEGER AS year
  FROM (SELECT DISTINCT city, tier FROM city_tiers) c,
       (SELECT DISTINCT left(code, 3) AS industry FROM industry_codes
        WHERE length(code) IN (3, 4)) g,
       (SELECT range AS year FROM range(1940, 2018)) y)"""

DENSE = """dense AS (
  SELECT g.city, g.tier, g.industry, g.year,
         coalesce(p.total, 0) AS total, coalesce(p.c1, 0) AS c1, coalesce(p.c2, 0) AS c2,
         coalesce(p.c3, 0) AS c3, coalesce(p.c4, 0) AS c4, coalesce(p.c5, 0) AS c5,
         coalesce(p.c6, 0) AS c6, coalesce(p.c7, 0) AS c7, coalesce(p.c8, 0) AS c8
  FROM grid g LEFT JOIN panel p
    ON g.city = p.city AND g.tier = p.tier AND g.industry = p.industry AND g.year = p.year)"""

PANEL_STAGES = [*OWNERSHIP_STAGES, CITY_BEST, counts_sql("counts_direct", "direct"),
                counts_sql("counts_inferred", "applied"), PANEL_CTE]


def landing_sql(source: str, columns: list[str]) -> str:
    fields = ", ".join(f'p[{i + 1}] AS "{c}"' for i, c in enumerate(columns))
    return (f"SELECT line_id, file_name, {fields} FROM ("
            f"SELECT line_id, file_name, string_split(line, chr(9)) AS p FROM landing_lines "
            f"WHERE starts_with(file_name, '{source}/')) WHERE len(p) = {len(columns)}")


FIRM_COLUMNS = ["company_id", "name", "reg_no", "legal_rep", "capital", "founded", "status",
                "reg_authority", "term_from", "term_to", "address", "province", "credit_code",
                "org_code", "revoked_on", "approved", "industry_code", "city", "legal_form", "scope"]

# -- one constant per job ---------------------------------------------------------------------

VALIDATED_FIRM_LINES = landing_sql("baseinfo", FIRM_COLUMNS)
VALIDATED_HOLDING_LINES = landing_sql(
    "partner", ["company_key", "holder_key", "holder_type", "amount", "holding_date", "ratio"])
VALIDATED_BRANCH_LINES = landing_sql("branches", ["company_key", "branch_name"])
VALIDATED_CHANGE_LINES = f"""SELECT line_id, file_name, company_key, change_type,
       CASE WHEN d THEN f2 ELSE f4 END AS change_date,
       CASE WHEN d THEN f3 ELSE f2 END AS "before",
       CASE WHEN d THEN f4 ELSE f3 END AS "after"
FROM (SELECT line_id, file_name, p[1] AS company_key, p[2] AS change_type, p[3] AS f2,
             p[4] AS f3, p[5] AS f4, coalesce(regexp_matches(p[3], '{DASHED_DATE}'), false) AS d
      FROM (SELECT line_id, file_name, string_split(line, chr(9)) AS p FROM landing_lines
            WHERE starts_with(file_name, 'changeinfo/'))
      WHERE len(p) = 5)"""

QUARANTINED_LINES = """SELECT line_id, source, fields, expected FROM (
  SELECT line_id, split_part(file_name, '/', 1) AS source,
         len(string_split(line, chr(9)))::INTEGER AS fields,
         (CASE split_part(file_name, '/', 1) WHEN 'baseinfo' THEN 20 WHEN 'partner' THEN 6
          WHEN 'changeinfo' THEN 5 WHEN 'branches' THEN 2 END)::INTEGER AS expected
  FROM landing_lines)
WHERE expected IS NULL OR fields <> expected"""

REPAIRED_CHANGES = _with(CHANGES_REPAIRED) + "SELECT * FROM changes_repaired"
REPAIRED_HOLDINGS = _with(HOLDINGS_REPAIRED) + "SELECT * FROM holdings_repaired"
VALID_ID_FIRMS = "SELECT * FROM firms WHERE length(company_id) = 32"
SHARE_RATIOS = (_with(HOLDINGS_REPAIRED) + f"SELECT *, {rank_ratio_sql('ratio')} AS rank_ratio, "
                f"{pct_ratio_sql('ratio')} AS pct_ratio FROM holdings_repaired")
REGISTRATION_YEARS = (f"SELECT company_id, name, founded, year FROM (SELECT *, {year_sql('founded')}"
                      " AS year FROM firms) WHERE year BETWEEN 1940 AND 2017")

RENAME_EVENTS = _with(CHANGES_REPAIRED, RENAMES) + "SELECT * FROM renames"
FORMER_NAMES = _with(CHANGES_REPAIRED, RENAMES, FORMER) + "SELECT * FROM former"
NAME_CONFLICTS = _with(CHANGES_REPAIRED, RENAMES, CONFLICTS) + "SELECT * FROM conflicts"
CONFLICT_COUNTS = (_with(CHANGES_REPAIRED, RENAMES, CONFLICTS)
                   + "SELECT name, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, name))"
                   "::INTEGER AS position FROM conflicts GROUP BY name")
CLEAN_ALIASES = _with(CHANGES_REPAIRED, RENAMES, FORMER, CONFLICTS, ALIASES) + "SELECT * FROM aliases"
ALL_NAMES = _with(*IDENTITY[:-1]) + "SELECT * FROM names"
NAME_MAP = _with(*IDENTITY) + "SELECT name, company_id FROM name_map"
RESOLVED_HOLDING_KEYS = _with(*IDENTITY, RESOLVED_HOLDINGS) + "SELECT * FROM resolved_holdings"
RESOLVED_CHANGE_KEYS = _with(*IDENTITY, RESOLVED_CHANGES) + "SELECT * FROM resolved_changes"
RESOLVED_BRANCH_KEYS = _with(*IDENTITY, RESOLVED_BRANCHES) + "SELECT * FROM resolved_branches"
LENIENT_HOLDING_KEYS = (_with(*IDENTITY) + "SELECT coalesce(m.company_id, h.company_key) AS "
                        "company_key, h.holder_key, h.holder_type, h.amount, h.holding_date, "
                        "h.ratio FROM holdings h LEFT JOIN name_map m ON h.company_key = m.name")

SCOPE_PHRASES = _with(PHRASES) + "SELECT * FROM phrases"
NORMALIZED_PHRASES = (_with(PHRASES) + f"SELECT *, regexp_replace(phrase, '{PHRASE_NOISE}', '', 'g')"
                      " AS normalized FROM phrases")
TAXONOMY_TERMS = """SELECT DISTINCT code, term FROM (
  SELECT code, unnest(regexp_split_to_array(description, '[。，；：\t]')) AS term
  FROM industry_codes) WHERE length(term) >= 2"""
EXACT_TERMS = _with(EXACT) + "SELECT * FROM exact"
KEYWORD_TERMS = _with(KEYWORDS) + "SELECT * FROM keywords"
EXACT_MATCHES = (_with(PHRASES, EXACT, EXACT_BEST)
                 + "SELECT p.*, e.code FROM phrases p JOIN exact_best e ON p.phrase = e.term")
KEYWORD_MATCHES = (_with(PHRASES, KEYWORDS, KEYWORD_BEST)
                   + "SELECT p.*, k.code FROM phrases p JOIN keyword_best k USING (phrase)")
CLASSIFIED_PHRASES = _with(*INDUSTRY[:-1]) + "SELECT * FROM classified"
SCOPE_CODES = _with(*INDUSTRY) + "SELECT * FROM industries"
UNMATCHED_PHRASES = (_with(PHRASES, KEYWORDS) + "SELECT phrase, count(*) AS n FROM phrases p "
                     "WHERE NOT EXISTS (SELECT 1 FROM keywords k WHERE contains(p.phrase, k.term))"
                     " GROUP BY phrase")
FIRST_LEVEL_ONE_KEYWORD = _with(PHRASES) + """, best AS (
  SELECT phrase, term FROM (
    SELECT d.phrase, t.term, row_number() OVER (
             PARTITION BY d.phrase ORDER BY length(t.term) DESC, t.term) AS rn
    FROM (SELECT DISTINCT phrase FROM phrases) d
    JOIN (SELECT DISTINCT term FROM level_terms WHERE level = 1) t ON contains(d.phrase, t.term))
  WHERE rn = 1)
SELECT p.*, b.term FROM phrases p LEFT JOIN best b USING (phrase)"""
AMBIGUOUS_TOKENS = """WITH tok AS (
  SELECT code, unnest(regexp_split_to_array(description, '[，、]')) AS token,
         unnest(range(1, len(regexp_split_to_array(description, '[，、]')) + 1)) AS pos
  FROM industry_codes),
amb AS (
  SELECT t.token FROM (SELECT DISTINCT token FROM tok WHERE token <> '') t
  JOIN industry_codes i ON contains(i.description, t.token)
  GROUP BY t.token HAVING count(*) >= 2)
SELECT i.code, coalesce(a.tokens, []) AS tokens FROM industry_codes i
LEFT JOIN (SELECT code, list(token ORDER BY pos) AS tokens FROM tok
           WHERE token IN (SELECT token FROM amb) GROUP BY code) a USING (code)"""

NESTED_SHAREHOLDERS = _with(*IDENTITY, RESOLVED_HOLDINGS, SHAREHOLDERS) + "SELECT * FROM shareholders"
CORPORATE_HOLDINGS = _with(HOLDINGS_REPAIRED, CORPORATE) + "SELECT * FROM corporate"
INVESTMENT_EDGES = _with(*IDENTITY, HOLDINGS_REPAIRED, CORPORATE, EDGES) + "SELECT * FROM edges"
NESTED_INVESTEES = (_with(*IDENTITY, HOLDINGS_REPAIRED, CORPORATE, EDGES, INVESTEES)
                    + "SELECT * FROM investees")
ADDRESS_CHANGE_ROWS = (_with(*IDENTITY, RESOLVED_CHANGES, ADDRESS_CHANGES)
                       + "SELECT * FROM address_changes")
NESTED_ADDRESS_CHANGES = (_with(*IDENTITY, RESOLVED_CHANGES, ADDRESS_CHANGES, NESTED_CHANGES)
                          + "SELECT * FROM nested_changes")
COMPANY_PROFILES = _with(*PROFILE_STAGES) + "SELECT * EXCLUDE (shareholders, investees, changes, industries), shareholders, investees, changes, industries FROM profile"
WIDE_ROWS = _with(*PROFILE_STAGES) + "SELECT * FROM wide"
PROFILE_BRANCHES = (_with(*PROFILE_STAGES, RESOLVED_BRANCHES)
                    + "SELECT p.company_id, p.name, coalesce(b.branches, []) AS branches "
                    "FROM profile p LEFT JOIN (SELECT company_id, list_sort(list_distinct("
                    "list(branch_name))) AS branches FROM resolved_branches GROUP BY company_id) b "
                    "ON p.company_id = b.company_id")
PROFILES_BY_STATUS = (_with(*PROFILE_STAGES) + "SELECT company_id, name, status, row_number() OVER ("
                      + "ORDER BY status NULLS FIRST, company_id NULLS FIRST, "
                      + ", ".join(f"{c} NULLS FIRST" for c in FIRM_COLUMNS
                                  if c not in ("status", "company_id"))
                      + ") AS position FROM profile")

OWNERSHIP_FORMS = _with(FORMS) + "SELECT * FROM forms"
DIRECT_CLASSES = _with(*PROFILE_STAGES, FORMS, DIRECT) + "SELECT * FROM direct"
UNCLASSIFIED_FIRMS = _with(*PROFILE_STAGES, FORMS, UNCLASSIFIED) + "SELECT * FROM unclassified"
HOLDER_CLASS_ROWS = _with(*PROFILE_STAGES, FORMS, HOLDER_CLASSES) + "SELECT * FROM holder_classes"
HOLDER_SLOTS = (_with(*PROFILE_STAGES) + "SELECT company_id, rank::INTEGER AS rank, holder_key FROM ("
                "SELECT company_id, unnest(holders) AS holder_key, unnest(range(1, len(holders) + 1))"
                " AS rank FROM wide) WHERE holder_key IS NOT NULL AND holder_key NOT IN ('', '-')")
_OWNERSHIP_RULES = [*PROFILE_STAGES, FORMS, UNCLASSIFIED, HOLDER_CLASSES, CANDIDATES]
SUBSIDIARY_RULE = _with(*_OWNERSHIP_RULES, SUBSIDIARY) + "SELECT * FROM subsidiary"
STATE_OWNED_RULE = _with(*_OWNERSHIP_RULES, STATE_OWNED) + "SELECT * FROM state_owned"
FOREIGN_OR_JOINT_RULE = _with(*_OWNERSHIP_RULES, FOREIGN_OR_JOINT) + "SELECT * FROM foreign_or_joint"
INFERRED_CLASSES = (_with(*_OWNERSHIP_RULES, SUBSIDIARY, STATE_OWNED, FOREIGN_OR_JOINT, INFERRED)
                    + "SELECT * FROM inferred")
APPLIED_CLASSES = _with(*OWNERSHIP_STAGES) + "SELECT * FROM applied"

MATCHED_CITIES = (_with(*PROFILE_STAGES, CITY_BEST) + "SELECT w.company_id, w.city AS value, "
                  "m.city, m.tier FROM wide w JOIN city_best m ON w.city = m.value")
INDUSTRY_GROUP_ROWS = (_with(*PROFILE_STAGES) + "SELECT company_id, left(code, 3) AS industry FROM ("
                       "SELECT company_id, unnest(industries) AS code FROM wide) "
                       "WHERE length(code) IN (3, 4)")
DIRECT_COUNTS = _with(*PANEL_STAGES) + "SELECT * FROM counts_direct"
INFERRED_COUNTS = _with(*PANEL_STAGES) + "SELECT * FROM counts_inferred"
COMBINED_COUNTS = (_with(*PANEL_STAGES) + "SELECT *, 'direct' AS source FROM counts_direct "
                   "UNION ALL SELECT *, 'inferred' FROM counts_inferred")
OWNERSHIP_PANEL = _with(*PANEL_STAGES) + "SELECT * FROM panel"
DIMENSION_GRID = _with(GRID) + "SELECT * FROM grid"
DENSE_PANEL = _with(*PANEL_STAGES, GRID, DENSE) + "SELECT * FROM dense"
PANEL_TOTALS = (_with(*PANEL_STAGES) + "SELECT coalesce(sum(total), 0)::BIGINT AS total, "
                "coalesce(sum(c8), 0)::BIGINT AS unclassified FROM panel")
SORTED_PANEL_KEYS = (_with(*PANEL_STAGES, GRID, DENSE) + "SELECT city, tier, industry, year, "
                     "row_number() OVER (ORDER BY city, tier, industry, year) AS position FROM dense")
PANEL_TEXT_LINES = (_with(*PANEL_STAGES, GRID, DENSE)
                    + "SELECT concat_ws(chr(9), city, tier, industry, year, total, c1, c2, c3, c4, "
                    "c5, c6, c7, c8) AS line, row_number() OVER (ORDER BY city, tier, industry, "
                    "year) AS position FROM dense")

LEGAL_FORM_COUNTS = """SELECT value, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, value))::INTEGER AS position
FROM (SELECT CASE WHEN legal_form = '' THEN '-' ELSE legal_form END AS value FROM firms
      WHERE legal_form IS NOT NULL)
GROUP BY value"""
SHAREHOLDER_COUNT_HISTOGRAM = (_with(*IDENTITY, RESOLVED_HOLDINGS, SHAREHOLDERS)
                               + "SELECT len(shareholders)::INTEGER AS holders, count(*) AS "
                               "companies FROM shareholders GROUP BY 1")
CODE_FREQUENCIES = (_with(*INDUSTRY) + "SELECT code, count(*) AS n, (row_number() OVER (ORDER BY "
                    "count(*) DESC, code))::INTEGER AS position FROM (SELECT company_id, "
                    "unnest(codes) AS code FROM industries) GROUP BY code")
CODE_SET_FREQUENCIES = (_with(*INDUSTRY) + "SELECT codes, count(*) AS n, (row_number() OVER "
                        "(ORDER BY count(*) DESC, codes))::INTEGER AS position FROM industries "
                        "GROUP BY codes")
DECLARED_CODE_CONFLICTS = (_with(*INDUSTRY) + """SELECT DISTINCT f.company_id,
       f.industry_code AS declared, coalesce(i.codes, []::VARCHAR[]) AS codes
FROM firms f
JOIN (SELECT DISTINCT code FROM industry_codes WHERE length(code) = 4) c
  ON f.industry_code = c.code
LEFT JOIN industries i ON i.company_id = f.company_id
WHERE NOT list_contains(coalesce(i.codes, []::VARCHAR[]), f.industry_code)""")
UNMAPPED_LEGAL_FORMS = """SELECT value AS label, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, value))::INTEGER AS position
FROM (SELECT CASE WHEN legal_form = '' THEN '-' ELSE legal_form END AS value FROM firms
      WHERE legal_form IS NOT NULL)
WHERE value <> '-' AND value NOT IN (SELECT legal_form FROM form_classes)
GROUP BY value"""
FIRST_HOLDER_COVERAGE = (_with(*PROFILE_STAGES, FORMS, UNCLASSIFIED)
                         + "SELECT count_if(holders[1] IN (SELECT name FROM name_map))::BIGINT AS "
                         "with_known, count_if(holders[1] IS NULL OR holders[1] NOT IN (SELECT name "
                         "FROM name_map))::BIGINT AS without_known FROM unclassified")
HOLDER_COVERAGE = (_with(*PROFILE_STAGES, FORMS, UNCLASSIFIED) + """, s AS (
  SELECT company_id, holder_key FROM (SELECT company_id, unnest(holders) AS holder_key
                                      FROM unclassified)
  WHERE holder_key IS NOT NULL AND holder_key NOT IN ('', '-'))
SELECT (SELECT count(*) FROM unclassified) AS companies, count(*) AS slots,
       count_if(holder_key IN (SELECT name FROM name_map))::BIGINT AS resolved,
       count(DISTINCT CASE WHEN holder_key IN (SELECT name FROM name_map) THEN company_id END)
         AS companies_resolved
FROM s""")
DICTIONARY_COVERAGE = _with(PHRASES) + """, t AS (SELECT DISTINCT level, term FROM level_terms),
hits AS (SELECT t.level, t.term, p.company_id FROM phrases p JOIN t ON p.phrase = t.term)
SELECT level::INTEGER AS level, term, count(DISTINCT company_id) AS companies, count(*) AS phrases
FROM hits GROUP BY level, term
UNION ALL
SELECT l.level::INTEGER, NULL, coalesce(h.companies, 0), coalesce(h.phrases, 0)
FROM (SELECT DISTINCT level FROM t) l
LEFT JOIN (SELECT level, count(DISTINCT company_id) AS companies, count(*) AS phrases
           FROM hits GROUP BY level) h USING (level)
UNION ALL
SELECT 0, NULL,
       (SELECT count(DISTINCT company_id) FROM firms
        WHERE scope IS NOT NULL AND scope NOT IN ('', '-')),
       (SELECT count(*) FROM phrases)"""

FIRM_CITIES = """firm_cities AS (
  SELECT company_id, city, tier FROM (
    SELECT f.company_id, d.city, d.tier, row_number() OVER (
             PARTITION BY f.rowid ORDER BY length(d.city), d.city, d.tier) AS rn
    FROM (SELECT company_id, city, row_number() OVER () AS rowid FROM firms WHERE city <> '') f
    JOIN city_tiers d ON contains(d.city, f.city))
  WHERE rn = 1)"""


def _year_in_range(col: str) -> str:
    return f"CASE WHEN {year_sql(col)} BETWEEN 1940 AND 2017 THEN {year_sql(col)} END"


ACTIVE_FIRMS = (_with(*INDUSTRY, FIRM_CITIES, f"""spans AS (
  SELECT company_id, entry, CASE WHEN left_in IS NOT NULL THEN greatest(entry, left_in) END AS left_in FROM (
    SELECT company_id, min({_year_in_range('founded')}) AS entry,
           max(coalesce({_year_in_range('revoked_on')}, CASE WHEN status = '注销' THEN {_year_in_range('approved')} END)) AS left_in
    FROM firms GROUP BY company_id) WHERE entry IS NOT NULL)""", """counted AS (
  SELECT DISTINCT s.company_id, entry, left_in, city, tier, code[1:3] AS industry
  FROM spans s JOIN firm_cities USING (company_id) JOIN (SELECT company_id, unnest(codes) AS code FROM industries) USING (company_id)
  WHERE length(code) IN (3, 4))""", """cells AS (
  SELECT city, tier, industry, unnest(range(min(entry), 2018)) AS year FROM counted GROUP BY city, tier, industry)""")
    + """SELECT city, tier, industry, year::INTEGER AS year, count_if(entry = year)::BIGINT AS entries,
       count_if(coalesce(left_in = year, false))::BIGINT AS exits,
       (count_if(entry <= year) - count_if(coalesce(left_in <= year, false)))::BIGINT AS active
FROM cells JOIN counted USING (city, tier, industry) GROUP BY city, tier, industry, year""")
CITY_FLOWS = (_with(*IDENTITY, HOLDINGS_REPAIRED, CORPORATE, FIRM_CITIES,
                    "held AS (" + resolve_sql("corporate", "holder_key, holder_type, amount, holding_date, ratio") + ")",
                    """links AS (
  SELECT company_id, investor_id, holding_date FROM (
    SELECT h.company_id, CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE h.holder_key END AS investor_id, holding_date
    FROM held h LEFT JOIN name_map m ON h.holder_key = m.name) WHERE length(investor_id) = 32)""",
                    "home AS (SELECT company_id AS id, min(city) AS city FROM firm_cities GROUP BY company_id)")
    + f"""SELECT i.city AS investor_city, c.city AS company_city, {_year_in_range('holding_date')} AS year,
       count(DISTINCT (investor_id, company_id)) AS investments, count(DISTINCT investor_id) AS investors
FROM links LEFT JOIN home i ON investor_id = i.id LEFT JOIN home c ON company_id = c.id GROUP BY ALL""")
SUGGESTED_CODES = (_with(*INDUSTRY, """declared AS (
  SELECT DISTINCT company_id, industry_code AS code FROM firms WHERE industry_code IN (SELECT code FROM industry_codes))""",
    """uses AS (
  SELECT DISTINCT company_id, phrase FROM phrases WHERE phrase NOT IN (SELECT phrase FROM classified))""")
    + """SELECT phrase, code, firms, support, support / firms AS share FROM (
  SELECT phrase, code, count(*) AS support, row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, code) AS rn
  FROM uses JOIN declared USING (company_id) GROUP BY phrase, code)
JOIN (SELECT phrase, count(DISTINCT company_id) AS firms FROM uses JOIN declared USING (company_id) GROUP BY phrase)
  USING (phrase) WHERE rn = 1""")
_HISTORY_DATE = r"""TRY_CAST(nullif(regexp_replace(regexp_extract(change_date,
  '^[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}|/[0-9]{1,2}/[0-9]{1,2}|年[0-9]{1,2}月[0-9]{1,2}日)'), '[年月/]', '-', 'g').rtrim('日'), '') AS DATE)"""
COMPANY_HISTORY = (_with(f"""change_log_guarded AS (
  SELECT company_key, change_type, CASE WHEN d THEN "after" ELSE change_date END AS change_date,
         CASE WHEN d THEN change_date ELSE "before" END AS "before", CASE WHEN d THEN "before" ELSE "after" END AS "after"
  FROM (SELECT *, NOT regexp_matches(change_date, '{DASHED_DATE}') AND regexp_matches("after", '{DASHED_DATE}') AS d
        FROM change_log))""", *IDENTITY,
    "resolved AS (" + resolve_sql("change_log_guarded", 'change_type, change_date, "before", "after"') + ")",
    f"""daily AS (
  SELECT company_id, attribute, {_HISTORY_DATE} AS day, "after", "before"
  FROM resolved JOIN (SELECT DISTINCT CASE list_name WHEN 'rename' THEN 'name' ELSE 'address' END AS attribute, label
                      FROM type_lists WHERE list_name IN ('rename', 'address')) ON change_type = label
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id, attribute, day ORDER BY "after" DESC, "before" DESC) = 1)""",
    """present AS (
  SELECT company_id, 'name' AS attribute, min(name) AS value FROM firms GROUP BY company_id
  UNION ALL SELECT company_id, 'address', min(address) FROM firms GROUP BY company_id)""")
    + """SELECT company_id, attribute, "after" AS value, day AS valid_from,
       lead(day) OVER (PARTITION BY company_id, attribute ORDER BY day) AS valid_to FROM daily
UNION ALL
SELECT company_id, attribute, "before", NULL, day FROM (
  SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY company_id, attribute ORDER BY day) = 1)
UNION ALL
SELECT company_id, attribute, value, NULL, NULL FROM present ANTI JOIN daily USING (company_id, attribute)""")

HOLDINGS_BY_DATE = (_with(*IDENTITY, HOLDINGS_REPAIRED, f"history AS ({COMPANY_HISTORY})", f"""dated AS (
  SELECT DISTINCT *, {_HISTORY_DATE.replace('change_date', 'holding_date')} AS day FROM holdings_repaired)""", """bearers AS (
  SELECT company_key, day, min(company_id) AS bearer FROM (SELECT DISTINCT company_key, day FROM dated)
  JOIN history ON attribute = 'name' AND length(company_id) = 32 AND value = company_key
    AND (valid_from IS NULL OR valid_from <= day) AND (valid_to IS NULL OR valid_to > day)
  WHERE day IS NOT NULL GROUP BY company_key, day HAVING count(DISTINCT company_id) = 1)""", """keyed AS (
  SELECT d.*, bearer, CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE d.company_key END AS id
  FROM dated d LEFT JOIN bearers b ON d.company_key = b.company_key AND d.day = b.day
  LEFT JOIN name_map m ON d.company_key = m.name)""")
    + """SELECT company_key, holder_key, holder_type, amount, holding_date, ratio,
       coalesce(bearer, CASE WHEN length(id) = 32 THEN id END) AS company_id,
       CASE WHEN bearer IS NOT NULL THEN 'date' WHEN length(id) = 32 THEN 'key' END AS how FROM keyed""")
FIRM_SURVIVAL = (_with(*OWNERSHIP_STAGES, f"""spans AS (
  SELECT company_id, greatest(entry, left_in) AS until, entry, left_in IS NOT NULL AS gone FROM (
    SELECT company_id, min({_year_in_range('founded')}) AS entry,
           max(coalesce({_year_in_range('revoked_on')}, CASE WHEN status = '注销' THEN {_year_in_range('approved')} END)) AS left_in
    FROM firms GROUP BY company_id) WHERE entry IS NOT NULL)""", """members AS (
  SELECT DISTINCT company_id, class, code[1:3] AS industry,
         CASE WHEN gone THEN until ELSE 2017 END - entry AS lifetime, gone
  FROM spans JOIN (SELECT company_id, class FROM direct UNION SELECT company_id, class FROM applied) USING (company_id)
  JOIN (SELECT company_id, unnest(codes) AS code FROM industries) USING (company_id) WHERE length(code) IN (3, 4))""",
    """ages AS (
  SELECT class, industry, unnest(range(max(lifetime) + 1)) AS age FROM members GROUP BY class, industry)""", """risks AS (
  SELECT class, industry, age, count_if(lifetime >= age) AS at_risk, count_if(lifetime = age AND gone) AS exits
  FROM ages JOIN members USING (class, industry) GROUP BY class, industry, age)""")
    + """SELECT class, industry, age::INTEGER AS age, at_risk::BIGINT AS at_risk, exits::BIGINT AS exits,
       product(1 - exits / at_risk) OVER (PARTITION BY class, industry ORDER BY age) AS survival FROM risks""")

# The direct stakes that integrated_ownership, circular_holdings and final_owners start from.
DIRECT_STAKES = (_with(*IDENTITY, """reported AS (
  SELECT company_key, holder_key, holder_type, CASE WHEN contains(amount, '%') THEN ratio ELSE amount END AS amount,
         holding_date, CASE WHEN contains(amount, '%') THEN amount ELSE ratio END AS ratio
  FROM (SELECT * FROM holdings UNION ALL SELECT * FROM group_holdings))""",
    "resolved AS (" + resolve_sql("reported", "holder_key, holder_type, amount, holding_date, ratio") + ")",
    f"""shares AS (
  SELECT r.company_id, CASE WHEN m.name IS NOT NULL THEN m.company_id ELSE r.holder_key END AS id,
         CASE WHEN holder_key = '' THEN '-' ELSE holder_key END AS text,
         greatest({pct_ratio_sql('ratio')}, 0) / 100.0 AS share
  FROM resolved r LEFT JOIN name_map m ON r.holder_key = m.name)""")
    + """SELECT CASE WHEN length(id) = 32 THEN id ELSE text END AS holder, coalesce(length(id) = 32, false) AS is_firm,
       company_id, sum(share)::DOUBLE / greatest(any_value(total), 1)::DOUBLE AS direct
FROM shares JOIN (SELECT company_id, sum(share) AS total FROM shares GROUP BY company_id) USING (company_id)
WHERE share > 0 GROUP BY ALL""")

# Job name -> reference SQL, for the jobs whose result it states exactly.
BY_JOB = {
    "validate_firm_lines": VALIDATED_FIRM_LINES,
    "validate_holding_lines": VALIDATED_HOLDING_LINES,
    "validate_change_lines": VALIDATED_CHANGE_LINES,
    "validate_branch_lines": VALIDATED_BRANCH_LINES,
    "quarantine_bad_lines": QUARANTINED_LINES,
    "repair_change_columns": REPAIRED_CHANGES,
    "repair_holding_columns": REPAIRED_HOLDINGS,
    "filter_valid_ids": VALID_ID_FIRMS,
    "share_ratio": SHARE_RATIOS,
    "registration_years": REGISTRATION_YEARS,
    "rename_events": RENAME_EVENTS,
    "former_names": FORMER_NAMES,
    "name_conflicts": NAME_CONFLICTS,
    "conflict_counts": CONFLICT_COUNTS,
    "clean_aliases": CLEAN_ALIASES,
    "all_names": ALL_NAMES,
    "build_name_map": NAME_MAP,
    "resolve_holding_keys": RESOLVED_HOLDING_KEYS,
    "resolve_change_keys": RESOLVED_CHANGE_KEYS,
    "resolve_branch_keys": RESOLVED_BRANCH_KEYS,
    "resolve_keys_lenient": LENIENT_HOLDING_KEYS,
    "scope_phrases": SCOPE_PHRASES,
    "normalize_phrases": NORMALIZED_PHRASES,
    "split_taxonomy": TAXONOMY_TERMS,
    "exact_dictionary": EXACT_TERMS,
    "keyword_dictionary": KEYWORD_TERMS,
    "match_exact": EXACT_MATCHES,
    "match_keyword": KEYWORD_MATCHES,
    "classify_phrases": CLASSIFIED_PHRASES,
    "classify_scope": SCOPE_CODES,
    "unmatched_phrases": UNMATCHED_PHRASES,
    "first_keyword": FIRST_LEVEL_ONE_KEYWORD,
    "ambiguous_keywords": AMBIGUOUS_TOKENS,
    "nest_shareholders": NESTED_SHAREHOLDERS,
    "corporate_holdings": CORPORATE_HOLDINGS,
    "investment_edges": INVESTMENT_EDGES,
    "nest_investees": NESTED_INVESTEES,
    "filter_address_changes": ADDRESS_CHANGE_ROWS,
    "nest_changes": NESTED_ADDRESS_CHANGES,
    "company_profile": COMPANY_PROFILES,
    "attach_branches": PROFILE_BRANCHES,
    "sort_profiles": PROFILES_BY_STATUS,
    "flatten_profile": WIDE_ROWS,
    "ownership_dictionary": OWNERSHIP_FORMS,
    "classify_legal_form": DIRECT_CLASSES,
    "unclassified_companies": UNCLASSIFIED_FIRMS,
    "holder_classes": HOLDER_CLASS_ROWS,
    "explode_holders": HOLDER_SLOTS,
    "infer_subsidiary": SUBSIDIARY_RULE,
    "infer_state_owned": STATE_OWNED_RULE,
    "infer_foreign_or_joint": FOREIGN_OR_JOINT_RULE,
    "infer_ownership": INFERRED_CLASSES,
    "apply_inferred_class": APPLIED_CLASSES,
    "match_city": MATCHED_CITIES,
    "industry_groups": INDUSTRY_GROUP_ROWS,
    "registration_counts_direct": DIRECT_COUNTS,
    "registration_counts_inferred": INFERRED_COUNTS,
    "combined_counts": COMBINED_COUNTS,
    "ownership_panel": OWNERSHIP_PANEL,
    "dimension_grid": DIMENSION_GRID,
    "dense_panel": DENSE_PANEL,
    "panel_totals": PANEL_TOTALS,
    "sort_panel": SORTED_PANEL_KEYS,
    "export_delimited_panel": PANEL_TEXT_LINES,
    "value_counts": LEGAL_FORM_COUNTS,
    "group_size_histogram": SHAREHOLDER_COUNT_HISTOGRAM,
    "code_frequency": CODE_FREQUENCIES,
    "combination_frequency": CODE_SET_FREQUENCIES,
    "unmapped_labels": UNMAPPED_LEGAL_FORMS,
    "code_conflicts": DECLARED_CODE_CONFLICTS,
    "first_holder_coverage": FIRST_HOLDER_COVERAGE,
    "holder_coverage": HOLDER_COVERAGE,
    "dictionary_coverage": DICTIONARY_COVERAGE,
    "active_firms_panel": ACTIVE_FIRMS,
    "city_investment_flows": CITY_FLOWS,
    "dictionary_suggestions": SUGGESTED_CODES,
    "company_history": COMPANY_HISTORY,
    "resolve_holdings_by_date": HOLDINGS_BY_DATE,
    "firm_survival": FIRM_SURVIVAL,
}
