r"""The queries restated in SQL (DuckDB dialect) over views named like the tables.

These are independent formulations used to cross-check the DataFrame jobs:
the tests run both and compare. They are built from shared common table
expressions, each named for what it computes.
"""

from __future__ import annotations

# White space at either end of a text.
_EDGES = r"'^\s+|\s+$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGES}, '', 'g')"


def _slug(expr: str) -> str:
    s = _strip(expr)
    s = f"(CASE WHEN ends_with({s}, '/') THEN left({s}, length({s}) - 1) ELSE {s} END)"
    s = f"(string_split({s}, '/'))[-1]"
    s = f"(string_split({s}, '?'))[1]"
    return f"nullif({_strip(s)}, '')"


def _number(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({expr} AS DOUBLE) END)"



def _by_name(names: str, values: str, key: str) -> str:
    """The value paired with ``key`` by position; the last paired occurrence wins."""
    n = f"least(coalesce(len({names}), 0), coalesce(len({values}), 0))"
    pos = f"list_position(list_reverse({names}[1:{n}]), '{key}')"
    return f"(CASE WHEN {pos} > 0 THEN {values}[{n} - {pos} + 1] END)"


def _title(expr: str) -> str:
    words = f"list_filter(regexp_split_to_array(lower({expr}), '\\s+'), lambda w: w <> '')"
    return (f"array_to_string(list_transform({words}, lambda w: CASE WHEN w = 'ipa' THEN 'IPA' "
            f"ELSE upper(w[1]) || w[2:] END), ' ')")

# ---- shared fragments -----------------------------------------------------------------------

SCHEME = rf"""
scheme_lines AS (
  SELECT line_no, string_split(coalesce(line, ''), ',') AS cells FROM topic_scheme),
scheme_header AS (
  SELECT l.line_no AS header_no,
         coalesce(list_bool_or(list_transform(l.cells, lambda c: upper({_strip('c')}) = 'MASTER')), false) AS has_master
  FROM scheme_lines l WHERE l.line_no = (SELECT min(line_no) FROM scheme_lines)),
scheme_parsed AS (
  SELECT l.line_no,
         upper({_strip('l.cells[1]')}) AS grp,
         CASE WHEN h.has_master THEN upper({_strip("coalesce(l.cells[2], '')")}) ELSE 'NONE' END AS master,
         CASE WHEN h.has_master THEN l.cells[3:] ELSE l.cells[2:] END AS term_cells
  FROM scheme_lines l CROSS JOIN scheme_header h WHERE l.line_no > h.header_no),
scheme_kept AS (
  SELECT grp, master, term_cells, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS ordinal
  FROM (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY line_no DESC) AS rk
        FROM scheme_parsed WHERE grp <> '') WHERE rk = 1),
scheme_cells AS (
  SELECT grp, master, ordinal, {_strip('cell')} AS cell
  FROM (SELECT grp, master, ordinal, unnest(term_cells) AS cell FROM scheme_kept)),
scheme_terms AS (
  SELECT DISTINCT grp, master, ordinal, TRY_CAST(cell AS BIGINT) AS signed_term FROM scheme_cells
  WHERE regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) <> 0),
scheme AS (
  SELECT grp, master, ordinal, signed_term FROM scheme_terms
  UNION ALL
  SELECT grp, master, ordinal, CAST(NULL AS BIGINT) FROM scheme_kept k
  WHERE NOT EXISTS (SELECT 1 FROM scheme_terms t WHERE t.grp = k.grp)),
groups AS (
  SELECT DISTINCT grp, master, ordinal, master <> 'MASTER' AS leaf FROM scheme),
includes AS (
  SELECT DISTINCT grp, master, signed_term AS term_id FROM scheme WHERE signed_term > 0),
excludes AS (
  SELECT DISTINCT grp, -signed_term AS term_id FROM scheme WHERE signed_term < 0),
tracked AS (
  SELECT DISTINCT term_id FROM includes),
pinned AS (
  SELECT g.grp, EXISTS (SELECT 1 FROM includes i WHERE i.grp = g.grp AND i.term_id IN
           (SELECT term_id FROM includes WHERE master = 'MASTER')) AS pinned
  FROM (SELECT DISTINCT grp FROM scheme) g)"""

MEMBERS = """
edges AS (
  SELECT DISTINCT term_taxonomy_id AS term_id, object_id AS page_id FROM post_term_links
  WHERE term_taxonomy_id IN (SELECT term_id FROM tracked)),
member_pairs AS (
  SELECT DISTINCT i.grp, e.page_id FROM includes i JOIN edges e USING (term_id)
  EXCEPT
  SELECT x.grp, e.page_id FROM excludes x JOIN edges e USING (term_id)),
members AS (
  SELECT m.grp, m.page_id, g.master, g.leaf, p.pinned
  FROM member_pairs m JOIN groups g USING (grp) JOIN pinned p USING (grp))"""

CALENDAR = """
calendar AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM (SELECT min(date) AS lo, max(date) AS hi FROM page_facts) WHERE lo IS NOT NULL)),
calendar_size AS (
  SELECT CAST(count(*) AS DOUBLE) AS n FROM calendar)"""

NET = """
newest_pv_scroll AS (
  SELECT page_id, date, metric, arg_max_null(value, seq) AS value FROM page_facts
  WHERE metric IN ('pageviews', 'scroll_events') GROUP BY page_id, date, metric),
net AS (
  SELECT page_id, date,
         max(value) FILTER (WHERE metric = 'pageviews')
           - coalesce(max(value) FILTER (WHERE metric = 'scroll_events'), 0) AS net
  FROM newest_pv_scroll GROUP BY page_id, date)"""

OUTLIERS = """
member_values AS (
  SELECT page_id, date, net AS v FROM net
  WHERE net IS NOT NULL AND page_id IN (SELECT page_id FROM members)),
page_stats AS (
  SELECT page_id, mu, (s2 - vmax * vmax) / n - mu * mu AS var
  FROM (SELECT page_id, s2, vmax, n, (s1 - vmax) / n AS mu
        FROM (SELECT page_id, sum(v) AS s1, sum(v * v) AS s2, max(v) AS vmax FROM member_values GROUP BY page_id)
        CROSS JOIN calendar_size)),
day_totals AS (
  SELECT m.grp, v.date, sum(v.v) AS d FROM member_values v JOIN members m USING (page_id) GROUP BY m.grp, v.date),
flag_candidates AS (
  SELECT v.page_id, v.date, v.v, m.grp, g.ordinal, 0.5 * t.d AS sub
  FROM member_values v JOIN page_stats s USING (page_id) JOIN members m USING (page_id)
  JOIN day_totals t ON t.grp = m.grp AND t.date = v.date JOIN groups g ON g.grp = m.grp
  WHERE s.var >= 0 AND v.v > s.mu + 10 * sqrt(s.var) AND v.v > 0.5 * t.d AND v.v > 5000),
flags AS (
  SELECT page_id, date, any_value(v) AS value, arg_max(sub, ordinal) AS substitute, arg_max(grp, ordinal) AS grp
  FROM flag_candidates GROUP BY page_id, date),
filtered AS (
  SELECT v.page_id, v.date, v.v AS net, CASE WHEN f.substitute > 0.01 THEN f.substitute ELSE v.v END AS filtered
  FROM member_values v LEFT JOIN flags f USING (page_id, date))"""

WEIGHTS = """
inv_weights AS (
  SELECT grp, page_id,
         CASE WHEN pinned THEN 1.0
              ELSE 1.0 / sum(CASE WHEN pinned THEN 0 ELSE 1 END) OVER (PARTITION BY page_id) END AS weight
  FROM members)"""

TOTALS = """
weighted_sums AS (
  SELECT w.grp, f.date, sum(w.weight * f.filtered) AS total
  FROM inv_weights w JOIN filtered f USING (page_id) GROUP BY w.grp, f.date),
totals AS (
  SELECT g.grp, g.master, g.leaf, c.date, coalesce(s.total, 0) AS total
  FROM groups g CROSS JOIN calendar c LEFT JOIN weighted_sums s ON s.grp = g.grp AND s.date = c.date),
page_shares AS (
  SELECT *, 100 * total / nullif(sum(CASE WHEN leaf THEN total END) OVER (PARTITION BY date), 0) AS score,
         CASE WHEN leaf THEN 100 * total / nullif(sum(CASE WHEN leaf THEN total END) OVER (PARTITION BY master, date), 0)
              ELSE total END AS subscore
  FROM totals)"""

SEARCH = r"""
query_tokens AS (
  SELECT DISTINCT query, token FROM (
    SELECT query, unnest(list_filter(regexp_split_to_array(lower(query), '\s+'), lambda x: x <> '')) AS token
    FROM (SELECT DISTINCT query FROM query_facts WHERE query IS NOT NULL))),
group_tokens AS (
  SELECT grp, token, count(*) OVER (PARTITION BY grp) AS n FROM (
    SELECT DISTINCT grp, token FROM (
      SELECT grp, unnest(list_filter(regexp_split_to_array(lower(grp), '\s+'), lambda x: x <> '')) AS token
      FROM (SELECT DISTINCT grp FROM groups)))),
matches AS (
  SELECT q.query, g.grp FROM query_tokens q JOIN group_tokens g USING (token)
  GROUP BY q.query, g.grp, g.n HAVING count(*) = g.n),
query_impressions AS (
  SELECT query, date, arg_max_null(value, seq) AS value FROM query_facts
  WHERE metric = 'impressions' AND query IS NOT NULL GROUP BY query, date),
match_counts AS (
  SELECT query, grp, count(*) OVER (PARTITION BY query) AS n FROM matches),
search_sums AS (
  SELECT m.grp, q.date, sum(q.value / m.n) AS total
  FROM query_impressions q JOIN match_counts m USING (query) WHERE q.value IS NOT NULL GROUP BY m.grp, q.date),
search_dates AS (
  SELECT DISTINCT date FROM query_facts WHERE date IN (SELECT date FROM calendar)),
search_totals AS (
  SELECT g.grp, g.master, g.leaf, d.date, coalesce(s.total, 0) AS total
  FROM groups g CROSS JOIN search_dates d LEFT JOIN search_sums s ON s.grp = g.grp AND s.date = d.date),
search_shares AS (
  SELECT *, 100 * total / nullif(sum(CASE WHEN leaf THEN total END) OVER (PARTITION BY date), 0) AS score,
         CASE WHEN leaf THEN 100 * total / nullif(sum(CASE WHEN leaf THEN total END) OVER (PARTITION BY master, date), 0)
              ELSE total END AS subscore
  FROM search_totals),
has_search AS (
  SELECT date, bool_or(total <> 0) AS has FROM search_totals GROUP BY date),
blended AS (
  SELECT p.grp, p.master, p.date,
         CASE WHEN coalesce(h.has, false) THEN 0.5 * p.score + 0.5 * s.score ELSE p.score END AS score,
         CASE WHEN coalesce(h.has, false) THEN 0.5 * p.subscore + 0.5 * s.subscore ELSE p.subscore END AS subscore
  FROM page_shares p LEFT JOIN search_shares s USING (grp, date) LEFT JOIN has_search h USING (date))"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n"


_CHAIN = (SCHEME, MEMBERS, CALENDAR, NET, OUTLIERS, WEIGHTS, TOTALS, SEARCH)

# ---- queries --------------------------------------------------------------------------------

LATEST_PAGEVIEWS = """
SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
WHERE metric = 'pageviews' GROUP BY page_id, date"""

FACT_CATALOG = """
SELECT min(date) AS first_date, max(date) AS last_date, CAST(max(date) - min(date) + 1 AS INTEGER) AS n_days,
       list_sort(list(DISTINCT metric)) AS metrics
FROM page_facts HAVING count(*) > 0"""

PAGE_977_SERIES = """
SELECT date, arg_max_null(value, seq) AS value FROM page_facts
WHERE page_id = 977 AND metric = 'pageviews' GROUP BY date ORDER BY date"""

NET_PAGEVIEWS = _with(NET) + "SELECT page_id, date, net FROM net"

DAY_CALENDAR = _with(CALENDAR) + """
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_index FROM calendar"""

MONTH_CALENDAR = _with(CALENDAR) + "SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM calendar"

PARSED_SCHEME = _with(SCHEME) + "SELECT grp, master, ordinal, signed_term FROM scheme"

TRACKED_EDGES = _with(SCHEME, MEMBERS) + "SELECT term_id, page_id FROM edges"

MASTER_TERM_GROUPS = _with(SCHEME) + """
SELECT DISTINCT b.master, b.term_id, i.grp, p.pinned
FROM (SELECT DISTINCT master, term_id FROM includes) b JOIN includes i USING (term_id) JOIN pinned p ON p.grp = i.grp"""

GROUP_MEMBERS = _with(SCHEME, MEMBERS) + "SELECT grp, page_id, master, leaf, pinned FROM members"

TRACKED_PAGES = _with(SCHEME, MEMBERS) + "SELECT DISTINCT page_id FROM members"

SCHEME_SUMMARY = _with(SCHEME, MEMBERS) + """
SELECT g.grp, g.master, g.ordinal, CAST(coalesce(m.n, 0) AS BIGINT) AS n_pages,
       CAST(count(*) OVER (PARTITION BY g.master) AS BIGINT) AS n_groups
FROM groups g LEFT JOIN (SELECT grp, count(*) AS n FROM members GROUP BY grp) m USING (grp)"""

SELF_MEMBERSHIP = _with(SCHEME) + "SELECT grp, grp AS series, master, 1.0 AS weight FROM groups"

PAGE_TERM_EDGES = "SELECT DISTINCT object_id AS page_id, term_taxonomy_id AS term_id FROM post_term_links"

PAGE_TERM_LISTS = """
SELECT page_id, array_to_string(list_transform(ids, lambda x: CAST(x AS VARCHAR)), ',') AS terms,
       CAST(len(ids) AS INTEGER) AS n_terms
FROM (SELECT object_id AS page_id, list_sort(list(DISTINCT term_taxonomy_id)) AS ids
      FROM post_term_links GROUP BY object_id)"""

SOURDOUGH_TAG_PAGES = """
SELECT DISTINCT l.term_taxonomy_id AS term_id, l.object_id AS page_id
FROM post_term_links l JOIN term_taxonomy t ON t.term_taxonomy_id = l.term_taxonomy_id
JOIN term_names n ON n.term_id = t.term_id
WHERE t.taxonomy = 'post_tag' AND n.name = 'sourdough'"""

PAGE_977_TERMS = """
SELECT l.page_id, l.term_id, n.name AS term, t.taxonomy
FROM (SELECT DISTINCT object_id AS page_id, term_taxonomy_id AS term_id FROM post_term_links WHERE object_id = 977) l
LEFT JOIN term_taxonomy t ON t.term_taxonomy_id = l.term_id LEFT JOIN term_names n ON n.term_id = t.term_id"""

PAGE_AND_TERM_LABELS = f"""
SELECT 'page' AS kind, i.id, coalesce({_slug('p.permalink')}, 'Unknown') AS label, CAST(NULL AS VARCHAR) AS taxonomy
FROM (SELECT post_id AS id FROM posts UNION SELECT object_id FROM post_term_links) i
LEFT JOIN posts p ON p.post_id = i.id
UNION ALL
SELECT 'term', i.id, n.name, t.taxonomy
FROM (SELECT term_taxonomy_id AS id FROM term_taxonomy UNION SELECT term_taxonomy_id FROM post_term_links) i
LEFT JOIN term_taxonomy t ON t.term_taxonomy_id = i.id LEFT JOIN term_names n ON n.term_id = t.term_id"""

TAXONOMY_IMPORT = f"""
SELECT e.page_id, e.term_id, {_slug('p.permalink')} AS slug, n.name AS term, t.taxonomy
FROM (SELECT DISTINCT object_id AS page_id, term_taxonomy_id AS term_id FROM post_term_links) e
LEFT JOIN posts p ON p.post_id = e.page_id
LEFT JOIN term_taxonomy t ON t.term_taxonomy_id = e.term_id LEFT JOIN term_names n ON n.term_id = t.term_id"""

INVERSE_WEIGHTS = _with(SCHEME, MEMBERS, WEIGHTS) + "SELECT grp, page_id, weight FROM inv_weights"

FLAGGED_SPIKES = _with(*_CHAIN[:5]) + "SELECT page_id, date, value, substitute, grp FROM flags"

DESPIKED_VALUES = _with(*_CHAIN[:5]) + "SELECT page_id, date, net, filtered FROM filtered"

GROUP_DAY_TOTALS = _with(*_CHAIN[:7]) + "SELECT grp, master, date, total FROM totals"

SHARE_OF_LEAVES = _with(*_CHAIN[:7]) + "SELECT grp, date, score FROM page_shares"

SHARE_OF_MASTER_LEAVES = _with(*_CHAIN[:7]) + "SELECT grp, date, subscore FROM page_shares"

QUERY_GROUP_MATCHES = _with(SCHEME, CALENDAR, SEARCH) + "SELECT query, grp FROM matches"

SEARCH_TOTALS = _with(SCHEME, CALENDAR, SEARCH) + "SELECT grp, date, total FROM search_totals"

BLENDED_DAILY = _with(*_CHAIN) + "SELECT grp, master, date, score, subscore FROM blended"

MONTHLY_TREND_INDEX = _with(*_CHAIN) + """
SELECT grp, master, CAST(date_trunc('month', date) AS DATE) AS month, median(score) AS score, median(subscore) AS subscore
FROM blended GROUP BY grp, master, CAST(date_trunc('month', date) AS DATE)"""

MONTHLY_SEARCH_SHARE = _with(SCHEME, CALENDAR, SEARCH) + """
SELECT grp, master, CAST(date_trunc('month', date) AS DATE) AS month, median(score) AS score, median(subscore) AS subscore
FROM search_shares GROUP BY grp, master, CAST(date_trunc('month', date) AS DATE)"""

TOP_SEARCH_QUERIES = _with(SCHEME, CALENDAR, SEARCH) + """,
monthly AS (
  SELECT query, CAST(date_trunc('month', date) AS DATE) AS month, sum(value) AS value
  FROM query_impressions WHERE value IS NOT NULL AND date IN (SELECT date FROM calendar)
  GROUP BY query, CAST(date_trunc('month', date) AS DATE)),
ranked AS (
  SELECT m.grp, q.month, q.query, q.value,
         row_number() OVER (PARTITION BY m.grp, q.month ORDER BY q.value DESC, q.query) AS rank
  FROM monthly q JOIN matches m USING (query))
SELECT grp, month, query, value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

DAILY_SCORE_LINES = _with(*_CHAIN) + """
SELECT 'score' AS panel, 'score ' || grp AS line, date, score AS value FROM blended
UNION ALL
SELECT 'subscore', 'subscore ' || grp, date, subscore FROM blended"""

MONTHLY_PAGE_SHARE = _with(SCHEME, MEMBERS, CALENDAR) + """,
pv AS (SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
       WHERE metric = 'pageviews' GROUP BY page_id, date),
sums AS (SELECT m.grp, p.date, sum(p.value) AS total FROM members m JOIN pv p USING (page_id)
         WHERE p.value IS NOT NULL GROUP BY m.grp, p.date),
totals AS (SELECT g.grp, g.leaf, c.date, coalesce(s.total, 0) AS total
           FROM groups g CROSS JOIN calendar c LEFT JOIN sums s ON s.grp = g.grp AND s.date = c.date),
shares AS (SELECT grp, date, 100 * total / nullif(sum(CASE WHEN leaf THEN total END) OVER (PARTITION BY date), 0) AS share
           FROM totals)
SELECT grp, CAST(date_trunc('month', date) AS DATE) AS month, median(share) AS share
FROM shares GROUP BY grp, CAST(date_trunc('month', date) AS DATE)"""

BAKING_DAILY_PAGEVIEWS = _with(SCHEME, MEMBERS, CALENDAR) + """,
pv AS (SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
       WHERE metric = 'pageviews' GROUP BY page_id, date),
listed AS (SELECT DISTINCT page_id FROM members WHERE grp = 'BAKING')
SELECT c.date, coalesce(s.total, 0) AS total FROM calendar c LEFT JOIN
  (SELECT date, sum(value) AS total FROM pv JOIN listed USING (page_id) WHERE value IS NOT NULL GROUP BY date) s
  USING (date)"""

MONTHLY_PAGEVIEW_ROLLUP = """
SELECT page_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS mean, median(value) AS median,
       coalesce(sum(value), 0) AS total
FROM (SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
      WHERE metric = 'pageviews' GROUP BY page_id, date)
GROUP BY page_id, CAST(date_trunc('month', date) AS DATE)"""

TRACKED_PAGEVIEW_STATS = _with(SCHEME, MEMBERS) + """,
pv AS (SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
       WHERE metric = 'pageviews' AND page_id IN (SELECT page_id FROM members) GROUP BY page_id, date)
SELECT page_id, count(*) FILTER (WHERE value <> 0) AS n_nonzero, avg(value) AS mean, median(value) AS median,
       stddev_pop(value) AS stddev, max(value) AS max_value, arg_min(date, (-value, date)) AS max_date,
       min(value) AS min_value, arg_min(date, (value, date)) AS min_date
FROM pv WHERE value IS NOT NULL GROUP BY page_id HAVING count(*) FILTER (WHERE value <> 0) > 0"""

TRACKED_RUNNING_MEDIAN = _with(SCHEME, MEMBERS) + """,
pv AS (SELECT page_id, date, arg_max_null(value, seq) AS value FROM page_facts
       WHERE metric = 'pageviews' AND page_id IN (SELECT page_id FROM members) GROUP BY page_id, date)
SELECT page_id, date, value,
       median(value) OVER (PARTITION BY page_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed
FROM pv WHERE value IS NOT NULL"""

TRACKED_PANEL = _with(SCHEME, MEMBERS, CALENDAR) + """,
frames AS (SELECT page_id, date, arg_max_null(value, seq) FILTER (WHERE metric = 'pageviews') AS pageviews,
                  arg_max_null(value, seq) FILTER (WHERE metric = 'scroll_events') AS scroll_events
           FROM page_facts WHERE metric IN ('pageviews', 'scroll_events') GROUP BY page_id, date)
SELECT p.page_id, c.date, f.pageviews, f.scroll_events
FROM (SELECT DISTINCT page_id FROM members) p CROSS JOIN calendar c LEFT JOIN frames f
  ON f.page_id = p.page_id AND f.date = c.date"""

SOURDOUGH_2022_PAGEVIEWS = f"""
SELECT page_id, date, pageviews FROM ({TRACKED_PANEL})
WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  AND page_id IN (SELECT page_id FROM ({GROUP_MEMBERS}) WHERE grp = 'SOURDOUGH')"""

PANEL_PROFILE = f"""
SELECT frame, n_series, n_dates, first_date, last_date, n_missing FROM (
  SELECT 'pageviews' AS frame, count(DISTINCT page_id) AS n_series, count(DISTINCT date) AS n_dates,
         min(date) AS first_date, max(date) AS last_date, count(*) FILTER (WHERE pageviews IS NULL) AS n_missing
  FROM ({TRACKED_PANEL})
  UNION ALL
  SELECT 'scroll_events', count(DISTINCT page_id), count(DISTINCT date), min(date), max(date),
         count(*) FILTER (WHERE scroll_events IS NULL)
  FROM ({TRACKED_PANEL}))"""

TRAFFIC_SLUGS = f"""
SELECT file_id, row_no, dimensions[1] AS path, {_slug('dimensions[1]')} AS slug
FROM traffic_reports WHERE feed = 'pv'"""

TRACKED_COUNTRY_ROWS = """
SELECT 'traffic' AS source, file_id, row_no, feed FROM traffic_reports WHERE country = 'United States'
UNION ALL
SELECT 'search', file_id, row_no, feed FROM search_reports WHERE country = 'usa'"""

SEARCH_VOLUME_ROWS = """
SELECT file_id, row_no, feed, keys[1] AS key_text, clicks, impressions FROM search_reports
WHERE feed = 'sp' OR (feed = 'st' AND clicks >= 1 AND impressions >= 50)"""

SEARCH_REPORT_ROWS = f"""
SELECT file_id, row_no, feed, report_date AS date, {_slug('keys[1]')} AS key_slug, clicks, ctr, impressions, position
FROM search_reports WHERE country = 'usa'"""

PAGEVIEW_METRIC_ROWS = f"""
SELECT file_id, row_no, regexp_replace(name, '^ga:', '') AS metric, {_number('metric_values[-1][pos]')} AS value
FROM (SELECT file_id, row_no, metric_values, unnest(metric_names) AS name,
             unnest(generate_series(1, len(metric_names))) AS pos
      FROM traffic_reports WHERE feed = 'pv')"""

RESOLVED_PAGE_ROWS = f"""
SELECT t.file_id, t.row_no, t.slug, s.page_id
FROM (SELECT file_id, row_no, {_slug('dimensions[1]')} AS slug FROM traffic_reports WHERE feed = 'pv') t
JOIN (SELECT slug, max(post_id) AS page_id FROM (SELECT {_slug('permalink')} AS slug, post_id FROM posts)
      WHERE slug IS NOT NULL GROUP BY slug) s USING (slug)
WHERE s.page_id > 0"""

FLATTENED_REPORTS = f"""
SELECT file_id, row_no, feed, report_date,
       coalesce(map_from_entries(list_transform(
         list_filter(generate_series(1, least(coalesce(len(dimension_names), 0), coalesce(len(dimensions), 0))),
                     lambda i: dimension_names[i] IS NOT NULL),
         lambda i: {{'k': dimension_names[i], 'v': dimensions[i]}})), MAP {{}}) AS dims,
       coalesce(map_from_entries(list_transform(
         list_filter(generate_series(1, least(coalesce(len(metric_names), 0), coalesce(len(metric_values[-1]), 0))),
                     lambda i: metric_names[i] IS NOT NULL),
         lambda i: {{'k': metric_names[i], 'v': {_number('metric_values[-1][i]')}}})), MAP {{}}) AS metrics
FROM traffic_reports"""

FACT_DEDUP_COUNTS = """
SELECT 'page_facts' AS table_name, count(*) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT page_id, metric, date FROM page_facts)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT page_id, metric, date FROM page_facts)) AS removed
FROM page_facts
UNION ALL
SELECT 'query_facts', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT query, metric, date FROM query_facts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT query, metric, date FROM query_facts))
FROM query_facts"""

MISSING_FEED_DATES = """
WITH feed_metrics AS (
  SELECT * FROM (VALUES
    ('pv', 'page', 'sessions'), ('pv', 'page', 'pageviews'), ('pv', 'page', 'uniquePageviews'),
    ('pv', 'page', 'avgSessionDuration'), ('pv', 'page', 'entrances'), ('pv', 'page', 'bounceRate'),
    ('pv', 'page', 'exitRate'), ('ev', 'page', 'scroll_events'),
    ('sp', 'page', 'clicks'), ('sp', 'page', 'ctr'), ('sp', 'page', 'impressions'), ('sp', 'page', 'position'),
    ('st', 'query', 'clicks'), ('st', 'query', 'ctr'), ('st', 'query', 'impressions'), ('st', 'query', 'position')
  ) AS t(feed, tbl, metric)),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT min(date) AS lo FROM page_facts) WHERE lo IS NOT NULL),
present AS (
  SELECT DISTINCT 'page' AS tbl, metric, date FROM page_facts
  UNION SELECT DISTINCT 'query', metric, date FROM query_facts)
SELECT DISTINCT f.feed, d.date FROM feed_metrics f CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.tbl = f.tbl AND p.metric = f.metric AND p.date = d.date)
  AND (f.feed = 'pv' OR (f.feed = 'ev' AND DATE '2024-01-31' - d.date < 800)
       OR (f.feed IN ('sp', 'st') AND DATE '2024-01-31' - d.date < 540))"""


# ---- landed rows as facts ---------------------------------------------------------------

PV_COLUMNS = ", ".join(
    f"{_number(_by_name('metric_names', 'metric_values[-1]', 'ga:' + m))} AS {m}" for m in (
        "sessions", "pageviews", "uniquePageviews", "avgSessionDuration", "entrances", "bounceRate", "exitRate"))

LANDED = f"""
pv_rows AS (
  SELECT file_id, row_no, landed_at, report_date AS date, {_slug('dimensions[1]')} AS slug, {PV_COLUMNS}
  FROM traffic_reports WHERE feed = 'pv' AND country = 'United States'),
ev_rows AS (
  SELECT file_id, row_no, landed_at, date, {_slug('label')} AS slug,
         {_number(_by_name('metric_names', 'metric_values[-1]', 'ga:totalEvents'))} AS scroll_events
  FROM (SELECT *, report_date AS date, {_by_name('dimension_names', 'dimensions', 'ga:eventLabel')} AS label
        FROM traffic_reports WHERE feed = 'ev' AND country = 'United States')
  WHERE starts_with(label, 'scrolled-to #2')),
sp_rows AS (
  SELECT file_id, row_no, landed_at, report_date AS date, {_slug('keys[1]')} AS slug, clicks, ctr, impressions, position
  FROM search_reports WHERE feed = 'sp' AND country = 'usa'),
landed_long AS (
  SELECT 'pv' AS feed, file_id, row_no, landed_at, date, slug, m.metric, m.value FROM (
    SELECT *, unnest([{{'metric': 'sessions', 'value': sessions}}, {{'metric': 'pageviews', 'value': pageviews}},
                      {{'metric': 'uniquePageviews', 'value': uniquePageviews}},
                      {{'metric': 'avgSessionDuration', 'value': avgSessionDuration}},
                      {{'metric': 'entrances', 'value': entrances}}, {{'metric': 'bounceRate', 'value': bounceRate}},
                      {{'metric': 'exitRate', 'value': exitRate}}]) AS m FROM pv_rows)
  UNION ALL
  SELECT 'ev', file_id, row_no, landed_at, date, slug, 'scroll_events', scroll_events FROM ev_rows
  UNION ALL
  SELECT 'sp', file_id, row_no, landed_at, date, slug, m.metric, m.value FROM (
    SELECT *, unnest([{{'metric': 'clicks', 'value': clicks}}, {{'metric': 'ctr', 'value': ctr}},
                      {{'metric': 'impressions', 'value': impressions}}, {{'metric': 'position', 'value': position}}]) AS m
    FROM sp_rows)),
slug_pages AS (
  SELECT slug, max(post_id) AS page_id FROM (SELECT {_slug('permalink')} AS slug, post_id FROM posts)
  WHERE slug IS NOT NULL GROUP BY slug),
landed_pages AS (
  SELECT l.feed, l.file_id, l.row_no, l.landed_at, s.page_id, l.metric, l.date, l.value
  FROM landed_long l JOIN slug_pages s USING (slug) WHERE s.page_id > 0),
landed_queries AS (
  SELECT 'st' AS feed, file_id, row_no, landed_at, query, m.metric, date, m.value FROM (
    SELECT file_id, row_no, landed_at, report_date AS date,
           nullif(substring({_slug('keys[1]')}, 1, 250), '') AS query,
           unnest([{{'metric': 'clicks', 'value': clicks}}, {{'metric': 'ctr', 'value': ctr}},
                   {{'metric': 'impressions', 'value': impressions}}, {{'metric': 'position', 'value': position}}]) AS m
    FROM search_reports WHERE feed = 'st' AND country = 'usa' AND clicks >= 1 AND impressions >= 50))"""

LANDED_PAGEVIEWS = _with(LANDED) + "SELECT file_id, row_no, date, slug, " + ", ".join(
    ["sessions", "pageviews", "uniquePageviews", "avgSessionDuration", "entrances", "bounceRate", "exitRate"]) + " FROM pv_rows"

SCROLL_EVENT_ROWS = _with(LANDED) + "SELECT file_id, row_no, date, slug, scroll_events FROM ev_rows"

PAGE_FACTS_AFTER_APPEND = _with(LANDED) + """
SELECT page_id, metric, date, arg_max_null(value, seq) AS value FROM (
  SELECT seq, page_id, metric, date, value FROM page_facts
  UNION ALL
  SELECT (SELECT coalesce(max(seq), 0) FROM page_facts)
         + row_number() OVER (ORDER BY landed_at, file_id, row_no, metric), page_id, metric, date, value
  FROM landed_pages)
GROUP BY page_id, metric, date"""

QUERY_FACTS_AFTER_APPEND = _with(LANDED) + """
SELECT query, metric, date, arg_max_null(value, seq) AS value FROM (
  SELECT seq, query, metric, date, value FROM query_facts
  UNION ALL
  SELECT (SELECT coalesce(max(seq), 0) FROM query_facts)
         + row_number() OVER (ORDER BY landed_at, file_id, row_no, query, metric), query, metric, date, value
  FROM landed_queries)
GROUP BY query, metric, date"""


def _synced_page_facts(pairs: str) -> str:
    return _with(LANDED) + f""",
pairs AS ({pairs}),
once AS (
  SELECT DISTINCT feed, file_id, row_no, landed_at, page_id, metric, date, value FROM landed_pages
  WHERE (feed, date) IN (SELECT feed, date FROM pairs))
SELECT page_id, metric, date, arg_max_null(value, seq) AS value FROM (
  SELECT seq, page_id, metric, date, value FROM page_facts
  UNION ALL
  SELECT (SELECT coalesce(max(seq), 0) FROM page_facts)
         + row_number() OVER (ORDER BY landed_at, file_id, row_no, metric), page_id, metric, date, value
  FROM once)
GROUP BY page_id, metric, date"""


SYNCED_PAGE_FACTS = _synced_page_facts(MISSING_FEED_DATES)

PULLED_PAGE_FACTS = _synced_page_facts("""
SELECT f.feed, CAST(d AS DATE) AS date
FROM (VALUES ('pv'), ('ev'), ('sp'), ('st')) AS f(feed)
CROSS JOIN (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS d
            FROM (SELECT min(date) AS lo FROM page_facts) WHERE lo IS NOT NULL)""")

STREAMED_PAGE_FACTS = _with(LANDED) + """
SELECT page_id, metric, date, arg_max_null(value, (landed_at, file_id, row_no)) AS value
FROM landed_pages WHERE feed IN ('pv', 'ev') GROUP BY page_id, metric, date"""

PANEL_AFTER_UPSERT = _with(SCHEME, MEMBERS, CALENDAR, LANDED) + """,
frames AS (SELECT page_id, date, arg_max_null(value, seq) AS pageviews FROM page_facts
           WHERE metric = 'pageviews' GROUP BY page_id, date),
panel AS (
  SELECT p.page_id, c.date, f.pageviews
  FROM (SELECT DISTINCT page_id FROM members) p CROSS JOIN calendar c
  LEFT JOIN frames f ON f.page_id = p.page_id AND f.date = c.date),
points AS (
  SELECT page_id, date, arg_max_null(pageviews, (landed_at, file_id, row_no)) AS pageviews
  FROM pv_rows JOIN slug_pages USING (slug) WHERE page_id > 0 GROUP BY page_id, date)
SELECT p.page_id, p.date, CASE WHEN q.page_id IS NOT NULL THEN q.pageviews ELSE p.pageviews END AS pageviews
FROM panel p LEFT JOIN points q ON q.page_id = p.page_id AND q.date = p.date"""

MERGED_PANELS = """
WITH pv AS (SELECT page_id, date, arg_max_null(value, seq) AS pageviews FROM page_facts
            WHERE metric = 'pageviews' GROUP BY page_id, date),
a_series AS (SELECT DISTINCT page_id FROM page_facts WHERE metric = 'pageviews' AND date < DATE '2023-01-01'),
b_series AS (SELECT DISTINCT page_id FROM page_facts WHERE metric = 'pageviews' AND date >= DATE '2022-07-01'),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT s.page_id, d.date FROM (SELECT page_id FROM a_series UNION SELECT page_id FROM b_series) s
         CROSS JOIN days d)
SELECT g.page_id, g.date,
       CASE WHEN g.page_id IN (SELECT page_id FROM b_series) AND g.date >= DATE '2022-07-01' THEN v.pageviews
            WHEN g.page_id IN (SELECT page_id FROM a_series) AND g.date <= DATE '2022-12-31' THEN v.pageviews
       END AS pageviews
FROM grid g LEFT JOIN pv v ON v.page_id = g.page_id AND v.date = g.date"""

COSINE = """
site_counts AS (
  SELECT term_id, CAST(count(*) AS DOUBLE) AS cnt FROM edges GROUP BY term_id),
site_profile AS (
  SELECT term_id, cnt / sqrt(sum(cnt * cnt) OVER ()) AS a FROM site_counts),
group_counts AS (
  SELECT m.grp, e.term_id, CAST(count(*) AS DOUBLE) AS cnt FROM members m JOIN edges e USING (page_id)
  GROUP BY m.grp, e.term_id),
group_profiles AS (
  SELECT grp, term_id, cnt / sqrt(sum(cnt * cnt) OVER (PARTITION BY grp)) AS c FROM group_counts),
site_dots AS (
  SELECT g.grp, sum(g.c * s.a) AS ca FROM group_profiles g JOIN site_profile s USING (term_id) GROUP BY g.grp),
page_terms_n AS (
  SELECT page_id, count(*) AS n FROM edges GROUP BY page_id),
affinity AS (
  SELECT m.grp, m.page_id,
         least(greatest(sum(g.c) / sqrt(any_value(n.n)) - coalesce(any_value(d.ca), 0), 0.05), 1.0) AS affinity
  FROM members m JOIN edges e USING (page_id) JOIN group_profiles g ON g.grp = m.grp AND g.term_id = e.term_id
  JOIN page_terms_n n ON n.page_id = m.page_id LEFT JOIN site_dots d ON d.grp = m.grp
  GROUP BY m.grp, m.page_id),
cos_weights AS (
  SELECT m.grp, m.page_id,
         CASE WHEN m.pinned THEN 1.0
              ELSE a.affinity / sum(CASE WHEN m.pinned THEN NULL ELSE a.affinity END) OVER (PARTITION BY m.page_id) END
           AS weight
  FROM members m JOIN affinity a USING (grp, page_id))"""

TERM_PROFILES = _with(SCHEME, MEMBERS, COSINE) + """
SELECT '*' AS profile, term_id, a AS weight FROM site_profile
UNION ALL
SELECT grp, term_id, c FROM group_profiles"""

COSINE_AFFINITY = _with(SCHEME, MEMBERS, COSINE) + "SELECT grp, page_id, affinity FROM affinity"

COSINE_WEIGHTS = _with(SCHEME, MEMBERS, COSINE) + "SELECT grp, page_id, weight FROM cos_weights"

MONTHLY_TREND_INDEX_COSINE = _with(SCHEME, MEMBERS, CALENDAR, NET, OUTLIERS, COSINE,
                                  TOTALS.replace("FROM inv_weights w", "FROM cos_weights w"), SEARCH) + """
SELECT grp, master, CAST(date_trunc('month', date) AS DATE) AS month, median(score) AS score, median(subscore) AS subscore
FROM blended GROUP BY grp, master, CAST(date_trunc('month', date) AS DATE)"""

OUTLIER_REPORT = _with(*_CHAIN[:5]) + f""",
report_pages AS (SELECT DISTINCT page_id FROM flags WHERE substitute > 0.1),
labels AS (SELECT post_id AS page_id, {_slug('permalink')} AS slug FROM posts)
SELECT f.page_id, coalesce(l.slug, 'Unknown') AS label, f.date, f.net AS value, g.substitute
FROM filtered f JOIN report_pages USING (page_id) LEFT JOIN labels l ON l.page_id = f.page_id
LEFT JOIN flags g ON g.page_id = f.page_id AND g.date = f.date"""

PANEL_COVERAGE = f"""
WITH panel AS ({TRACKED_PANEL}),
cells AS (SELECT page_id, date, 'pageviews' AS frame, pageviews AS value FROM panel
          UNION ALL SELECT page_id, date, 'scroll_events', scroll_events FROM panel),
spans AS (SELECT frame, min(date) FILTER (WHERE value IS NOT NULL) AS first_date,
                 max(date) FILTER (WHERE value IS NOT NULL) AS last_date FROM cells GROUP BY frame)
SELECT c.frame, c.page_id, count(c.value) AS n_points, any_value(s.first_date) AS first_date,
       any_value(s.last_date) AS last_date
FROM cells c JOIN spans s USING (frame) GROUP BY c.frame, c.page_id"""

CHART_EXPORT_ROWS = f"""
SELECT master, month, strftime(month, '%b-%Y') AS month_label, {_title('grp')} AS label, coalesce(score, 0.0) AS value
FROM ({MONTHLY_TREND_INDEX}) WHERE master <> 'MASTER'"""


def all_sql() -> dict[str, str]:
    """Restated SQL per query name."""
    return {
        "latest_metrics": LATEST_PAGEVIEWS,
        "fact_catalog": FACT_CATALOG,
        "page_series": PAGE_977_SERIES,
        "net_metric": NET_PAGEVIEWS,
        "day_calendar": DAY_CALENDAR,
        "month_calendar": MONTH_CALENDAR,
        "load_scheme": PARSED_SCHEME,
        "tracked_edges": TRACKED_EDGES,
        "master_term_groups": MASTER_TERM_GROUPS,
        "group_membership": GROUP_MEMBERS,
        "tracked_pages": TRACKED_PAGES,
        "scheme_summary": SCHEME_SUMMARY,
        "self_membership": SELF_MEMBERSHIP,
        "page_term_edges": PAGE_TERM_EDGES,
        "page_term_lists": PAGE_TERM_LISTS,
        "pages_for_terms": SOURDOUGH_TAG_PAGES,
        "terms_for_pages": PAGE_977_TERMS,
        "label_pages_terms": PAGE_AND_TERM_LABELS,
        "import_taxonomy": TAXONOMY_IMPORT,
        "inverse_weights": INVERSE_WEIGHTS,
        "flag_outliers": FLAGGED_SPIKES,
        "replace_outliers": DESPIKED_VALUES,
        "group_totals": GROUP_DAY_TOTALS,
        "share_of_all": SHARE_OF_LEAVES,
        "share_of_master": SHARE_OF_MASTER_LEAVES,
        "match_queries": QUERY_GROUP_MATCHES,
        "search_attribution": SEARCH_TOTALS,
        "blend_scores": BLENDED_DAILY,
        "trend_index": MONTHLY_TREND_INDEX,
        "chart_series": DAILY_SCORE_LINES,
        "search_trend_index": MONTHLY_SEARCH_SHARE,
        "top_search_queries": TOP_SEARCH_QUERIES,
        "monthly_page_share": MONTHLY_PAGE_SHARE,
        "sum_pages": BAKING_DAILY_PAGEVIEWS,
        "monthly_rollup": MONTHLY_PAGEVIEW_ROLLUP,
        "series_summary": TRACKED_PAGEVIEW_STATS,
        "median_prefilter": TRACKED_RUNNING_MEDIAN,
        "densify_panel": TRACKED_PANEL,
        "slice_panel": SOURDOUGH_2022_PAGEVIEWS,
        "panel_profile": PANEL_PROFILE,
        "key_by_slug": TRAFFIC_SLUGS,
        "filter_country": TRACKED_COUNTRY_ROWS,
        "filter_search_volume": SEARCH_VOLUME_ROWS,
        "load_search_reports": SEARCH_REPORT_ROWS,
        "unpivot_metrics": PAGEVIEW_METRIC_ROWS,
        "resolve_page_ids": RESOLVED_PAGE_ROWS,
        "load_scroll_events": SCROLL_EVENT_ROWS,
        "dedup_facts": FACT_DEDUP_COUNTS,
        "missing_dates": MISSING_FEED_DATES,
        "load_pageviews": LANDED_PAGEVIEWS,
        "flatten_reports": FLATTENED_REPORTS,
        "append_page_metrics": PAGE_FACTS_AFTER_APPEND,
        "append_search_metrics": QUERY_FACTS_AFTER_APPEND,
        "sync_facts": SYNCED_PAGE_FACTS,
        "sync_facts_pull": PULLED_PAGE_FACTS,
        "stream_report_ingest": STREAMED_PAGE_FACTS,
        "upsert_series": PANEL_AFTER_UPSERT,
        "merge_panels": MERGED_PANELS,
        "term_profiles": TERM_PROFILES,
        "cosine_affinity": COSINE_AFFINITY,
        "cosine_weights": COSINE_WEIGHTS,
        "trend_index_cosine": MONTHLY_TREND_INDEX_COSINE,
        "outlier_report": OUTLIER_REPORT,
        "panel_coverage": PANEL_COVERAGE,
        "snapshot_panel": TRACKED_PANEL,
        "refresh_panel": TRACKED_PANEL.replace("f.pageviews, f.scroll_events", "f.pageviews"),
        "refresh_search_panel": SEARCH_TOTALS,
        "export_chart_json": CHART_EXPORT_ROWS,
    }
