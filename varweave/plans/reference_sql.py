"""Reference SQL (DuckDB dialect) stating what the queries return, for tests.

Each constant is one SELECT over the source tables, registered as views under
their table names.  They are written independently of the Spark plans, in the
plainest form SQL allows, so a test comparing the two checks the Spark plan
against the stated rules rather than against itself.  Shared pieces (the
variant key rules, INFO lookups) are common table expressions composed below.
"""

from __future__ import annotations

# Unicode-aware strip is approximated by ASCII white space plus vertical tab.
_WS = r"'^[\s\x0b]+|[\s\x0b]+$'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_WS}, '', 'g')"


def _chrom(x: str) -> str:
    c = f"regexp_replace({_strip(x)}, '^[cC][hH][rR]', '')"
    return f"(CASE WHEN {c} = 'M' THEN 'MT' ELSE {c} END)"


def _nullif_empty(x: str) -> str:
    return f"(CASE WHEN {x} <> '' THEN {x} END)"


# Normalised variant keys of every variant row.
VARIANT_KEYS_CTE = f"""
vr_base AS (
  SELECT v.*,
    TRY_CAST({_strip('v.coordinate')} AS DECIMAL(38,12)) AS p_dec,
    strpos(v.variant, '>') AS gt_at,
    (v.ref IS NOT NULL AND v.alt IS NOT NULL) AS has_both
  FROM variant_rows v
),
vr_parsed AS (
  SELECT *,
    CASE WHEN gt_at > 0 THEN substr(variant, 1, gt_at - 1) ELSE variant END AS g_ref_raw,
    CASE WHEN gt_at > 0 THEN substr(variant, gt_at + 1) END AS g_rest
  FROM vr_base
),
vr_alleles AS (
  SELECT *, upper({_strip('g_ref_raw')}) AS g_ref FROM vr_parsed
),
vr_alleles2 AS (
  SELECT *,
    list_filter(list_transform(string_split(g_rest, '/'), lambda x: upper({_strip('x')})), lambda x: x <> '' AND x <> g_ref)[1] AS g_alt,
    list_filter(list_transform(string_split(g_rest, '/'), lambda x: upper({_strip('x')})), lambda x: x <> '') AS s_alts
  FROM vr_alleles
),
keys AS (
  SELECT call_id, sample_id, file_name, line_no, gene AS cell, panel_category,
    {_chrom('chr')} AS chrom,
    CASE WHEN p_dec = floor(p_dec) THEN CAST(p_dec AS BIGINT) END AS pos,
    {_nullif_empty(_strip("upper(CASE WHEN has_both THEN ref ELSE g_ref_raw END)"))} AS ref,
    {_nullif_empty(_strip("upper(CASE WHEN has_both THEN alt ELSE g_alt END)"))} AS alt,
    {_strip('gene')} AS gene,
    {_nullif_empty(_strip("upper(CASE WHEN has_both THEN ref WHEN gt_at > 0 THEN g_ref END)"))} AS sref,
    {_nullif_empty(_strip("upper(CASE WHEN has_both THEN alt WHEN gt_at > 0 THEN (CASE WHEN len(s_alts) > 1 AND s_alts[1] = g_ref THEN s_alts[2] ELSE s_alts[1] END) END)"))} AS salt
  FROM vr_alleles2
)"""

_COMPLETE = "chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL"

# Gene tokens of a row: split on , ; |, stripped, upper-cased, empties dropped.
GENE_TOKENS_CTE = f"""
tokens AS (
  SELECT call_id, sample_id, chrom, pos, ref, alt, t AS token, i AS token_index FROM (
    SELECT *, unnest(l) AS t, generate_subscripts(l, 1) AS i FROM (
      SELECT *, list_transform(string_split_regex(cell, '[,;|]'), lambda x: upper({_strip('x')})) AS l FROM keys
    )
  ) WHERE t <> ''
)"""

INGEST_VARIANT_TSV_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT call_id, sample_id, chrom, pos, ref, alt, gene FROM keys"""

GENE_VARIANT_COUNTS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE},
per_row AS (SELECT DISTINCT call_id, sample_id, chrom, pos, ref, alt, token FROM tokens WHERE token <> '.')
SELECT token AS gene, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
  count(DISTINCT CASE WHEN {_COMPLETE} THEN struct_pack(c := chrom, p := pos, r := ref, a := alt) END) AS n_keys
FROM per_row GROUP BY token"""

RECURRENT_VARIANTS_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples, count(*) AS n_rows
FROM keys WHERE {_COMPLETE} GROUP BY chrom, pos, ref, alt HAVING count(DISTINCT sample_id) >= 2"""

SAMPLE_QC_SUMMARY_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT sample_id, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT ({_COMPLETE})) AS n_incomplete,
  count(*) FILTER (WHERE {_COMPLETE} AND length(ref) = 1 AND length(alt) = 1) AS n_snv,
  count(*) FILTER (WHERE {_COMPLETE} AND NOT (length(ref) = 1 AND length(alt) = 1) AND length(alt) > length(ref)) AS n_insertion,
  count(*) FILTER (WHERE {_COMPLETE} AND NOT (length(ref) = 1 AND length(alt) = 1) AND length(alt) < length(ref)) AS n_deletion,
  count(*) FILTER (WHERE {_COMPLETE} AND NOT (length(ref) = 1 AND length(alt) = 1) AND length(alt) = length(ref)) AS n_substitution
FROM keys GROUP BY sample_id"""

CHROMOSOMES_PRESENT_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT chrom, count(*) AS n_rows FROM keys WHERE chrom IS NOT NULL GROUP BY chrom"""

CANDIDATE_KEYS_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT DISTINCT chrom, pos, ref, alt FROM keys WHERE {_COMPLETE}"""

# Exact distinct keys per chromosome; the query's estimate must lie within 5% of these.
EXACT_DISTINCT_KEYS_PER_CHROM_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT chrom, CAST(count(DISTINCT struct_pack(p := pos, r := ref, a := alt)) AS DOUBLE) AS approx_keys
FROM keys WHERE {_COMPLETE} GROUP BY chrom"""

VALIDATE_VARIANT_ROWS_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT call_id, sample_id,
  CASE WHEN chrom IS NULL OR {_strip('chrom')} = '' THEN 'chrom' WHEN pos IS NULL THEN 'pos'
       WHEN ref IS NULL THEN 'ref' ELSE 'alt' END AS reason
FROM keys WHERE NOT ({_COMPLETE})"""

EXPORT_LOCUS_LIST_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT call_id, sample_id, line_no,
  CASE WHEN chrom IS NULL OR pos IS NULL THEN '.' ELSE 'chr' || chrom || ':' || CAST(pos AS VARCHAR) END AS locus
FROM keys"""

# One label per panel and gene: the last entry wins.
GENE_PANELS_CTE = f"""
panel_exact AS (
  SELECT p.panel, p.gene, g.model_of_inheritance AS moi, g.gel_status AS gs
  FROM (SELECT panel, upper(gene_symbol) AS gene, max(entry_id) AS e FROM panel_genes WHERE gene_symbol IS NOT NULL GROUP BY ALL) p
  JOIN panel_genes g ON g.entry_id = p.e
),
gene_panels AS (
  SELECT panel, gene, label,
    CASE WHEN regexp_extract(label, '\\(([^)]+)\\)', 1) = '' THEN '.' ELSE regexp_extract(label, '\\(([^)]+)\\)', 1) END AS evidence
  FROM (
    SELECT panel, gene, coalesce(moi, '.') || ' (' ||
      CASE WHEN gs IS NULL THEN 'Unknown'
           WHEN regexp_full_match({_strip('gs')}, '[+-]?[0-9]+') THEN
             CASE WHEN TRY_CAST({_strip('gs')} AS HUGEINT) = 3 THEN 'Green'
                  WHEN TRY_CAST({_strip('gs')} AS HUGEINT) = 2 THEN 'Amber' ELSE 'Red/Low' END
           ELSE gs END || ')' AS label
    FROM panel_exact
  )
)"""

LOAD_GENE_PANELS_SQL = f"""WITH {GENE_PANELS_CTE}
SELECT panel, gene, label, evidence FROM gene_panels"""

# Panel labels of every variant row (three panels, tokens in order).
ROW_PANELS_CTE = f"""
row_labels AS (
  SELECT t.call_id,
    string_agg(coalesce(m.label, '.'), '; ' ORDER BY t.token_index) AS mendeliome,
    string_agg(coalesce(i.label, '.'), '; ' ORDER BY t.token_index) AS incidentalome,
    string_agg(coalesce(p.label, '.'), '; ' ORDER BY t.token_index) AS paediatric
  FROM tokens t
  LEFT JOIN gene_panels m ON m.panel = 'Mendeliome' AND m.gene = t.token
  LEFT JOIN gene_panels i ON i.panel = 'Incidentalome' AND i.gene = t.token
  LEFT JOIN gene_panels p ON p.panel = 'Additional findings_Paediatric' AND p.gene = t.token
  GROUP BY t.call_id
),
row_panels AS (
  SELECT k.call_id, k.sample_id, k.gene, k.panel_category, k.chrom, k.pos, k.ref, k.alt, k.sref, k.salt, k.file_name, k.line_no,
    CASE WHEN k.cell IS NULL OR {_strip('k.cell')} IN ('', '.') THEN '.' ELSE coalesce(nullif(r.mendeliome, ''), '.') END AS mendeliome,
    CASE WHEN k.cell IS NULL OR {_strip('k.cell')} IN ('', '.') THEN '.' ELSE coalesce(nullif(r.incidentalome, ''), '.') END AS incidentalome,
    CASE WHEN k.cell IS NULL OR {_strip('k.cell')} IN ('', '.') THEN '.' ELSE coalesce(nullif(r.paediatric, ''), '.') END AS paediatric
  FROM keys k LEFT JOIN row_labels r ON r.call_id = k.call_id
),
relevant AS (
  SELECT * FROM row_panels WHERE CASE
    WHEN panel_category IS NOT NULL THEN {_strip('panel_category')} IN (
      'Mendeliome (primary diagnostic panel)',
      'Paediatric Additional Findings (childhood-onset actionable)',
      'Incidentalome (adult-onset actionable)')
    ELSE {_strip('mendeliome')} NOT IN ('', '.', 'nan', 'NaN', '<NA>')
      OR {_strip('incidentalome')} NOT IN ('', '.', 'nan', 'NaN', '<NA>')
      OR {_strip('paediatric')} NOT IN ('', '.', 'nan', 'NaN', '<NA>') END
)"""


def _evidence(c: str) -> str:
    e = f"regexp_extract({c}, '\\(([^)]+)\\)', 1)"
    return f"CASE WHEN {e} = '' THEN '.' ELSE {e} END"


ANNOTATE_PANELS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}
SELECT call_id, mendeliome, incidentalome, paediatric,
  {_evidence('mendeliome')} AS mendeliome_evidence, {_evidence('incidentalome')} AS incidentalome_evidence,
  {_evidence('paediatric')} AS paediatric_evidence
FROM row_panels"""

FILTER_CLINICALLY_RELEVANT_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}
SELECT call_id FROM relevant"""

# First missense score per key in file order.
MISSENSE_CTE = f"""
missense AS (
  SELECT chrom, pos, ref, alt, TRY_CAST({_strip('arg_min(struct_pack(r := revel), row_no).r')} AS DOUBLE) AS revel_score FROM (
    SELECT row_no, {_chrom('chr')} AS chrom, hg19_pos AS pos, ref, alt, revel FROM missense_scores
  ) GROUP BY chrom, pos, ref, alt
)"""

LOAD_MISSENSE_SCORES_SQL = f"""WITH {MISSENSE_CTE} SELECT * FROM missense"""

ANNOTATE_REVEL_SQL = f"""WITH {VARIANT_KEYS_CTE}, {MISSENSE_CTE}
SELECT k.call_id, CASE WHEN length(k.ref) = 1 AND length(k.alt) = 1 THEN m.revel_score END AS revel_score
FROM keys k LEFT JOIN missense m ON m.chrom = k.chrom AND m.pos = k.pos AND m.ref = k.ref AND m.alt = k.alt"""

PANEL_MISSENSE_SLICE_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {MISSENSE_CTE}
SELECT r.call_id, r.sample_id, r.gene, r.mendeliome,
  CASE WHEN length(r.ref) = 1 AND length(r.alt) = 1 THEN m.revel_score END AS revel_score
FROM relevant r LEFT JOIN missense m ON m.chrom = r.chrom AND m.pos = r.pos AND m.ref = r.ref AND m.alt = r.alt"""

AM_CTE = f"""
am AS (
  SELECT chrom, pos, ref, alt, w.p AS am_pathogenicity, w.c AS am_class FROM (
    SELECT chrom, pos, ref, alt, arg_min(struct_pack(p := am_pathogenicity, c := am_class), row_no) AS w FROM (
      SELECT row_no, {_chrom('chrom')} AS chrom, pos, ref, alt, am_pathogenicity, am_class FROM am_scores
    ) GROUP BY chrom, pos, ref, alt
  )
)"""

LOAD_AM_SCORES_SQL = f"""WITH {AM_CTE} SELECT * FROM am"""

ANNOTATE_ALPHAMISSENSE_SQL = f"""WITH {VARIANT_KEYS_CTE}, {AM_CTE}
SELECT k.call_id, a.am_pathogenicity, a.am_class
FROM keys k LEFT JOIN am a ON a.chrom = k.chrom AND a.pos = k.pos AND a.ref = k.ref AND a.alt = k.alt"""

REVEL_BY_AM_CLASS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {MISSENSE_CTE}, {AM_CTE}
SELECT a.am_class, count(*) AS n_rows, avg(m.revel_score) AS mean_revel
FROM keys k
JOIN missense m ON m.chrom = k.chrom AND m.pos = k.pos AND m.ref = k.ref AND m.alt = k.alt AND length(k.ref) = 1 AND length(k.alt) = 1
JOIN am a ON a.chrom = k.chrom AND a.pos = k.pos AND a.ref = k.ref AND a.alt = k.alt
WHERE m.revel_score IS NOT NULL AND a.am_class IS NOT NULL
GROUP BY a.am_class"""

RESTRICT_MISSENSE_TO_CANDIDATES_SQL = f"""WITH {VARIANT_KEYS_CTE}
SELECT s.row_no FROM missense_scores s
WHERE EXISTS (SELECT 1 FROM keys k WHERE {_COMPLETE.replace('chrom', 'k.chrom').replace('pos', 'k.pos').replace('ref', 'k.ref').replace('alt', 'k.alt')}
  AND length(k.ref) = 1 AND length(k.alt) = 1
  AND k.chrom = {_chrom('s.chr')} AND k.pos = s.hg19_pos AND k.ref = s.ref AND k.alt = s.alt)"""


def _info_value(info: str, key: str) -> str:
    """Raw value of the last `key` token of an INFO text ('' for a flag marker), or NULL when absent."""
    toks = f"list_filter(string_split({info}, ';'), lambda t: t <> '' AND split_part(t, '=', 1) = '{key}')"
    last = f"{toks}[-1]"
    return f"(CASE WHEN len({toks}) = 0 THEN NULL WHEN strpos({last}, '=') > 0 THEN substr({last}, strpos({last}, '=') + 1) ELSE chr(1) END)"


def _info_text(info: str, key: str) -> str:
    v = _info_value(info, key)
    return f"(CASE WHEN {v} = chr(1) THEN 'True' ELSE coalesce(nullif({_strip(v)}, ''), '.') END)"


CLINICAL_ALLELES_CTE = f"""
clin AS (
  SELECT site_id, CAST(i - 1 AS INTEGER) AS alt_index, {_chrom('chrom')} AS chrom, pos, upper({_strip('ref')}) AS ref,
    upper({_strip('a')}) AS alt, {_info_text('info', 'CLNSIG')} AS clnsig
  FROM (SELECT *, unnest(string_split(alt, ',')) AS a, generate_subscripts(string_split(alt, ','), 1) AS i FROM clinical_sites)
)"""

CLINVAR_CONFLICTS_SQL = f"""WITH {CLINICAL_ALLELES_CTE}
SELECT chrom, pos, ref, alt, count(*) AS n_records, count(DISTINCT clnsig) FILTER (WHERE clnsig <> '.') AS n_significances
FROM clin GROUP BY chrom, pos, ref, alt
HAVING count(DISTINCT clnsig) FILTER (WHERE clnsig <> '.') >= 2"""

LATE_STEP_EVENTS_SQL = """
SELECT log_id, sample_id, epoch_us(logged_at - event_time) / 1e6 AS delay_seconds
FROM step_log WHERE epoch_us(logged_at - event_time) / 1e6 > 3600"""

_EVENTS_CTE = """
ev AS (SELECT DISTINCT sample_id, step, status, event_time, attempt FROM step_log)"""

STEP_FAILURE_RATES_SQL = f"""WITH {_EVENTS_CTE}
SELECT step, started, failed, failed / started AS failure_rate FROM (
  SELECT step,
    count(DISTINCT struct_pack(s := sample_id, a := attempt)) FILTER (WHERE status = 'started') AS started,
    count(DISTINCT struct_pack(s := sample_id, a := attempt)) FILTER (WHERE status = 'failed') AS failed
  FROM ev GROUP BY step
) WHERE started > 0"""

STEP_DURATIONS_SQL = f"""WITH {_EVENTS_CTE},
st AS (SELECT sample_id, step, attempt, min(event_time) AS t0 FROM ev WHERE status = 'started' GROUP BY ALL),
oc AS (SELECT sample_id, step, attempt, min(event_time) AS t1,
         arg_min(status, struct_pack(t := event_time, u := CASE status WHEN 'failed' THEN 3 ELSE 4 END)) AS outcome
       FROM ev WHERE status IN ('completed', 'failed') GROUP BY ALL)
SELECT st.sample_id, st.step, st.attempt, oc.outcome, epoch_us(oc.t1 - st.t0) / 1e6 AS seconds
FROM st JOIN oc USING (sample_id, step, attempt)"""

_LAST_EVENT_CTE = f"""{_EVENTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY event_time DESC, attempt DESC,
    list_position(['panelapp', 'revel', 'alphamissense', 'clinvar', 'gnomad', 'vep', 'spliceai'], step) DESC,
    list_position(['started', 'skipped', 'failed', 'completed'], status) DESC) AS rn
  FROM ev
),
last_ev AS (SELECT * FROM ranked WHERE rn = 1)"""

SAMPLE_STATUS_FROM_LOG_SQL = f"""WITH {_LAST_EVENT_CTE}
SELECT sample_id,
  CASE WHEN step = 'spliceai' AND status = 'completed' THEN 'completed' WHEN status = 'failed' THEN 'failed' ELSE 'in_progress' END AS status,
  step AS last_step, status AS last_event_status, attempt, event_time AS last_event_time
FROM last_ev"""

RESUME_FAILED_SAMPLES_SQL = f"""WITH {_LAST_EVENT_CTE}
SELECT sample_id, step AS resume_step, attempt + 1 AS next_attempt FROM last_ev WHERE status = 'failed'"""


def _vcf_records_cte() -> str:
    fields = "string_split(line, chr(9))"
    return f"""
vrec AS (
  SELECT file_name, line_no, {fields} AS f FROM vcf_lines
  WHERE NOT starts_with(line, '#') AND {_strip('line')} <> '' AND len({fields}) >= 8
    AND regexp_full_match({_strip(f'{fields}[2]')}, '[+-]?[0-9]+')
)"""


VCF_INFO_ENTRIES_SQL = f"""WITH {_vcf_records_cte()},
toks AS (
  SELECT file_name, line_no, t, i FROM (
    SELECT file_name, line_no, unnest(string_split(f[8], ';')) AS t, generate_subscripts(string_split(f[8], ';'), 1) AS i FROM vrec
  ) WHERE t <> ''
),
kv AS (
  SELECT file_name, line_no, split_part(t, '=', 1) AS info_key,
    CASE WHEN strpos(t, '=') > 0 THEN substr(t, strpos(t, '=') + 1) END AS value,
    row_number() OVER (PARTITION BY file_name, line_no, split_part(t, '=', 1) ORDER BY i DESC) AS rn
  FROM toks
)
SELECT file_name, line_no, info_key, value FROM kv WHERE rn = 1"""

VCF_HEADER_SAMPLES_SQL = """
SELECT file_name, CAST(i - 1 AS INTEGER) AS sample_index, s AS sample_name FROM (
  SELECT file_name, unnest(f[10:]) AS s, generate_subscripts(f[10:], 1) AS i FROM (
    SELECT file_name, string_split(line, chr(9)) AS f FROM vcf_lines WHERE starts_with(line, '#CHROM')
  )
)"""

CONTIG_STYLE_SQL = """
SELECT CASE WHEN bool_or(chrom = 'chr1') AND NOT bool_or(chrom = '1') THEN 'chr'
            WHEN bool_or(chrom = '1') AND NOT bool_or(chrom = 'chr1') THEN 'plain' END AS style
FROM genome_tiles"""

TRANSCRIPTS_CTE = """
tx AS (
  SELECT tx_name, gene, chrom, strand, tx_start + 1 AS tx_start, tx_end,
    list_transform(list_slice(string_split(exon_starts, ','), 1, len(string_split(exon_starts, ',')) - 1), lambda x: CAST(x AS BIGINT) + 1) AS exon_starts,
    list_transform(list_slice(string_split(exon_ends, ','), 1, len(string_split(exon_ends, ',')) - 1), lambda x: CAST(x AS BIGINT)) AS exon_ends
  FROM transcripts
)"""

LOAD_TRANSCRIPTS_SQL = f"""WITH {TRANSCRIPTS_CTE} SELECT * FROM tx"""

SITES_CTE = """
sites AS (
  SELECT chrom, pos, sref AS ref, salt AS alt,
    arg_min(call_id, struct_pack(f := file_name, l := line_no, c := call_id)) AS first_call_id
  FROM relevant WHERE chrom IS NOT NULL AND pos IS NOT NULL AND sref IS NOT NULL AND salt IS NOT NULL
  GROUP BY chrom, pos, sref, salt
)"""

DISTINCT_RELEVANT_SITES_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE}
SELECT * FROM sites"""

OVERLAP_TRANSCRIPTS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE}, {TRANSCRIPTS_CTE}
SELECT s.chrom, s.pos, s.ref, s.alt, t.tx_name, t.gene, t.strand
FROM sites s JOIN tx t ON t.chrom = s.chrom AND t.tx_start <= s.pos AND s.pos <= t.tx_end"""

BOUNDARY_DISTANCES_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE}, {TRANSCRIPTS_CTE}
SELECT s.chrom, s.pos, s.ref, s.alt, t.tx_name, t.tx_start - s.pos AS to_start, t.tx_end - s.pos AS to_end,
  list_sort(list_transform(list_concat(t.exon_starts, t.exon_ends), lambda b: [abs(b - s.pos), b - s.pos]))[1][2] AS to_exon
FROM sites s JOIN tx t ON t.chrom = s.chrom AND t.tx_start <= s.pos AND s.pos <= t.tx_end"""


def _genome_range(chrom: str, start: str, end: str) -> str:
    """Upper-case genome bases of 1-based [start, end] on a normalised chromosome, or NULL."""
    contig = f"(CASE WHEN {chrom} = 'MT' THEN 'chrM' ELSE 'chr' || {chrom} END)"
    start, end = f"({start})", f"({end})"
    return f"""(SELECT CASE WHEN {start} >= 1 AND length(j) = {end} - {start} + 1 THEN upper(j) END FROM (
      SELECT substr(string_agg(g.seq, '' ORDER BY g.tile), CAST({start} - 1 - min(g.tile) * 10000 + 1 AS BIGINT), CAST({end} - {start} + 1 AS BIGINT)) AS j
      FROM genome_tiles g WHERE g.chrom = {contig} AND g.tile BETWEEN floor(({start} - 1) / 10000) AND floor(({end} - 1) / 10000)
      HAVING count(*) = floor(({end} - 1) / 10000) - floor(({start} - 1) / 10000) + 1))"""


REFERENCE_MISMATCH_CHECK_SQL = f"""WITH {VARIANT_KEYS_CTE},
checked AS (
  SELECT k.call_id, k.chrom, k.pos, k.ref, {_genome_range('k.chrom', 'k.pos', 'k.pos + length(k.ref) - 1')} AS genome_ref
  FROM keys k WHERE {_COMPLETE.replace('chrom', 'k.chrom').replace('pos', 'k.pos').replace('ref', 'k.ref').replace('alt', 'k.alt')}
)
SELECT * FROM checked WHERE genome_ref IS NULL OR genome_ref <> ref"""

ATTACH_SEQUENCE_WINDOW_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE}
SELECT s.chrom, s.pos, s.ref, s.alt, {_genome_range('s.chrom', 's.pos - 5050', 's.pos + 5050')} AS seq FROM sites s"""


_CLINICAL_FIELDS = ["ALLELEID", "CLNSIG", "CLNREVSTAT", "CLNDN", "CLNDISDB", "CLNHGVS", "CLNVC", "MC", "ORIGIN", "GENEINFO", "RS"]

# Clinical record alleles with their reported fields and upper-case gene symbols.
CLINICAL_FULL_CTE = f"""
clin_full AS (
  SELECT site_id, CAST(i - 1 AS INTEGER) AS alt_index, {_chrom('chrom')} AS chrom, pos, upper({_strip('ref')}) AS ref,
    upper({_strip('a')}) AS alt, coalesce(nullif({_strip('vid')}, ''), '.') AS vid,
    {", ".join(f"{_info_text('info', k)} AS {k.lower()}" for k in _CLINICAL_FIELDS)},
    coalesce(nullif({_strip('info')}, ''), '.') AS info_text,
    list_distinct_ordered AS genes
  FROM (
    SELECT *, unnest(string_split(alt, ',')) AS a, generate_subscripts(string_split(alt, ','), 1) AS i,
      list_reduce(
        list_prepend([]::VARCHAR[], list_transform(
          list_filter(string_split(coalesce({_info_value('info', 'GENEINFO')}, ''), '|'), lambda t: t <> '' AND t <> chr(1)),
          lambda t: [upper({_strip("split_part(t, ':', 1)")})])),
        lambda acc, x: CASE WHEN list_contains(acc, x[1]) THEN acc ELSE list_concat(acc, x) END
      ) AS list_distinct_ordered
    FROM clinical_sites
  )
)"""

LOAD_CLINICAL_SITES_SQL = f"""WITH {CLINICAL_FULL_CTE}
SELECT site_id, alt_index, chrom, pos, ref, alt, vid, {", ".join(k.lower() for k in _CLINICAL_FIELDS)}, info_text AS info, genes
FROM clin_full"""

_CLINVAR_COLUMNS = ["clinvar_id"] + ["clinvar_" + k.lower() for k in _CLINICAL_FIELDS] + ["clinvar_info"]
_CLINVAR_SOURCES = ["vid"] + [k.lower() for k in _CLINICAL_FIELDS] + ["info_text"]

ROW_CLINVAR_CTE = f"""
row_genes AS (
  SELECT t.* FROM tokens t JOIN keys k USING (call_id)
  WHERE k.cell IS NOT NULL AND {_strip('k.cell')} NOT IN ('', '.')
),
matched AS (
  SELECT g.call_id, g.token, g.token_index, c.site_id, c.alt_index,
    {", ".join(f"c.{src} AS {dst}" for src, dst in zip(_CLINVAR_SOURCES, _CLINVAR_COLUMNS))}
  FROM row_genes g JOIN clin_full c
    ON c.chrom = g.chrom AND c.pos = g.pos AND c.ref = g.ref AND c.alt = g.alt AND list_contains(c.genes, g.token)
),
long_values AS (
  UNPIVOT matched ON {", ".join(_CLINVAR_COLUMNS)} INTO NAME field VALUE value
),
first_values AS (
  SELECT call_id, token, field, value, min(token_index) AS ti, min(struct_pack(s := site_id, a := alt_index)) AS o
  FROM long_values WHERE value <> '.' GROUP BY ALL
),
level1 AS (
  SELECT call_id, token, field, min(ti) AS ti, string_agg(value, ' | ' ORDER BY o) AS v FROM first_values GROUP BY ALL
),
level2 AS (
  SELECT call_id, field, string_agg(v, ' | ' ORDER BY ti) AS v FROM (
    SELECT call_id, field, v, min(ti) AS ti FROM level1 GROUP BY ALL
  ) GROUP BY ALL
),
row_clinvar AS (
  SELECT k.call_id, k.sample_id, {", ".join(f"coalesce(max(CASE WHEN l.field = '{c}' THEN l.v END), '.') AS {c}" for c in _CLINVAR_COLUMNS)}
  FROM keys k LEFT JOIN level2 l USING (call_id) GROUP BY k.call_id, k.sample_id
)"""

ANNOTATE_CLINVAR_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {CLINICAL_FULL_CTE}, {ROW_CLINVAR_CTE}
SELECT call_id, {", ".join(_CLINVAR_COLUMNS)} FROM row_clinvar"""

_POPULATIONS = ["AFR", "AMR", "ASJ", "EAS", "FIN", "NFE", "OTH", "SAS"]
_POPULATION_FIELDS = ["AC", "AN", "AF", "nhomalt"] + [f"{s}_{p}" for p in _POPULATIONS for s in ("AC", "AN", "AF")] + ["popmax", "faf95_popmax"]


def _allele_value(key: str) -> str:
    v = _info_value("info", key)
    text = _strip(v)
    pick = (f"(CASE WHEN strpos({text}, ',') > 0 THEN (CASE WHEN len(string_split({text}, ',')) = n_alts "
            f"THEN {_strip(f'string_split({text}, \',\')[alt_index + 1]')} ELSE {text} END) ELSE {text} END)")
    return f"(CASE WHEN {v} IS NULL THEN '.' WHEN {v} = chr(1) THEN 'TRUE' WHEN {pick} = '' THEN '.' ELSE {pick} END)"


POPULATION_ALLELES_CTE = f"""
pop_alleles AS (
  SELECT site_id, source_file, line_no, CAST(i - 1 AS INTEGER) AS alt_index, len(string_split(alt, ',')) AS n_alts,
    {_chrom('chrom')} AS chrom, pos, upper({_strip('ref')}) AS ref, upper({_strip('a')}) AS alt, filter, info
  FROM (SELECT *, unnest(string_split(alt, ',')) AS a, generate_subscripts(string_split(alt, ','), 1) AS i FROM population_sites)
),
pop_values AS (
  SELECT *, {", ".join(f'{_allele_value(f)} AS "{f}"' for f in _POPULATION_FIELDS)} FROM pop_alleles
)"""

LOAD_POPULATION_SITES_SQL = f"""WITH {POPULATION_ALLELES_CTE}
SELECT site_id, alt_index, chrom, pos, alt, field, value FROM (
  UNPIVOT (SELECT site_id, alt_index, chrom, pos, alt, {", ".join(f'"{f}"' for f in _POPULATION_FIELDS)} FROM pop_values)
  ON {", ".join(f'"{f}"' for f in _POPULATION_FIELDS)} INTO NAME field VALUE value
)"""

_GNOMAD_COLUMNS = ["gnomad_filter"] + ["gnomad_" + f.lower() for f in _POPULATION_FIELDS] + ["gnomad_source_file", "gnomad_info"]

ROW_GNOMAD_CTE = f"""
pop_first AS (
  SELECT chrom, pos, ref, alt, arg_min(struct_pack(
      gnomad_filter := coalesce(nullif({_strip('filter')}, ''), '.'),
      {", ".join(f'gnomad_{f.lower()} := "{f}"' for f in _POPULATION_FIELDS)},
      gnomad_source_file := source_file, gnomad_info := coalesce(nullif({_strip('info')}, ''), '.')),
    struct_pack(k := CASE WHEN ends_with(source_file, '.gz') THEN 0 WHEN ends_with(source_file, '.bgz') THEN 1 ELSE 2 END,
                n := source_file, l := line_no, a := alt_index, s := site_id)) AS w
  FROM pop_values GROUP BY chrom, pos, ref, alt
),
row_gnomad AS (
  SELECT k.call_id, k.sample_id, {", ".join(f"coalesce(p.w.{c}, '.') AS {c}" for c in _GNOMAD_COLUMNS)}
  FROM keys k LEFT JOIN pop_first p ON p.chrom = k.chrom AND p.pos = k.pos AND p.ref = k.ref AND p.alt = k.alt
)"""

ANNOTATE_GNOMAD_SQL = f"""WITH {VARIANT_KEYS_CTE}, {POPULATION_ALLELES_CTE}, {ROW_GNOMAD_CTE}
SELECT call_id, {", ".join(_GNOMAD_COLUMNS)} FROM row_gnomad"""

RESTRICT_POPULATION_TO_CANDIDATES_SQL = f"""WITH {VARIANT_KEYS_CTE}, {POPULATION_ALLELES_CTE},
cand AS (SELECT DISTINCT chrom, pos, ref, alt FROM keys WHERE {_COMPLETE})
SELECT a.site_id, CAST(count(*) AS INTEGER) AS matched_alleles
FROM pop_alleles a JOIN cand c ON c.chrom = a.chrom AND c.pos = a.pos AND c.ref = a.ref AND c.alt = a.alt
GROUP BY a.site_id"""

RARE_CLINICAL_VARIANTS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {CLINICAL_FULL_CTE}, {ROW_CLINVAR_CTE}, {POPULATION_ALLELES_CTE}, {ROW_GNOMAD_CTE},
j AS (
  SELECT c.call_id, c.sample_id, c.clinvar_clnsig, g.gnomad_af,
    CASE WHEN regexp_full_match(g.gnomad_af, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.gnomad_af AS DOUBLE) END AS af
  FROM row_clinvar c JOIN row_gnomad g USING (call_id)
)
SELECT call_id, sample_id, clinvar_clnsig, af FROM j
WHERE clinvar_clnsig <> '.' AND (gnomad_af = '.' OR af IS NULL OR af < 0.01)"""

PANEL_GENE_HITS_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE},
per_row AS (SELECT DISTINCT call_id, sample_id, token FROM tokens WHERE token <> '.'),
per_gene AS (SELECT token AS gene, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples FROM per_row GROUP BY token)
SELECT p.panel, p.gene, coalesce(g.n_rows, 0) AS n_rows, coalesce(g.n_samples, 0) AS n_samples
FROM gene_panels p LEFT JOIN per_gene g ON g.gene = p.gene"""

_VCF_SAMPLES_CTE = """
vcf_samples AS (
  SELECT file_name, any_value(string_split(line, chr(9))[10:]) AS samples FROM vcf_lines WHERE starts_with(line, '#CHROM') GROUP BY file_name
)"""

VCF_SAMPLE_GENOTYPES_SQL = f"""WITH {_vcf_records_cte()}, {_VCF_SAMPLES_CTE},
per_alt AS (
  SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS alt_index, f FROM (
    SELECT *, generate_subscripts(string_split(f[5], ','), 1) AS i FROM vrec
  )
),
calls AS (
  SELECT p.file_name, p.line_no, p.alt_index, s.samples[j] AS sample_name, p.f[9 + j] AS sample_field,
    CASE WHEN len(p.f) > 8 THEN list_position(string_split(p.f[9], ':'), 'GT') END AS gt_at
  FROM per_alt p JOIN vcf_samples s USING (file_name), range(1, len(s.samples) + 1) r(j)
  WHERE j <= len(p.f) - 9
)
SELECT file_name, line_no, alt_index, sample_name,
  CASE WHEN gt_at IS NOT NULL THEN string_split(sample_field, ':')[gt_at] END AS gt
FROM calls"""

COHORT_GENOTYPE_COUNTS_SQL = f"""WITH {_vcf_records_cte()}, {_VCF_SAMPLES_CTE},
per_alt AS (
  SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS alt_index, {_chrom('f[1]')} AS chrom,
    CAST({_strip('f[2]')} AS BIGINT) AS pos, upper({_strip('f[4]')}) AS ref, upper({_strip('string_split(f[5], \',\')[i]')}) AS alt, f
  FROM (SELECT *, generate_subscripts(string_split(f[5], ','), 1) AS i FROM vrec)
),
calls AS (
  SELECT p.chrom, p.pos, p.ref, p.alt, p.alt_index,
    CASE WHEN len(p.f) > 8 AND list_position(string_split(p.f[9], ':'), 'GT') IS NOT NULL
         THEN string_split(p.f[9 + j], ':')[list_position(string_split(p.f[9], ':'), 'GT')] END AS gt
  FROM per_alt p JOIN vcf_samples s USING (file_name), range(1, len(s.samples) + 1) r(j)
  WHERE j <= len(p.f) - 9
),
coded AS (SELECT *, string_split_regex(gt, '[/|]') AS codes, CAST(alt_index + 1 AS VARCHAR) AS k FROM calls)
SELECT chrom, pos, ref, alt,
  count(*) FILTER (WHERE gt IS NOT NULL AND list_contains(codes, k) AND NOT list_bool_and(list_transform(codes, lambda c: c = k))) AS n_het,
  count(*) FILTER (WHERE gt IS NOT NULL AND list_bool_and(list_transform(codes, lambda c: c = k))) AS n_hom,
  count(*) FILTER (WHERE gt IS NULL OR list_contains(codes, '.')) AS n_missing
FROM coded GROUP BY chrom, pos, ref, alt"""


_SITE_CTES = f"{VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE}, {TRANSCRIPTS_CTE}"

# Why each relevant site can or cannot be scored, at distance 50 (half window 5050).
SCORABILITY_CTE = f"""
site_checks AS (
  SELECT s.chrom, s.pos, s.ref, s.alt,
    CASE WHEN s.pos - 5050 < 1 THEN 'window_start'
         WHEN NOT EXISTS (SELECT 1 FROM tx t WHERE t.chrom = s.chrom AND t.tx_start <= s.pos AND s.pos <= t.tx_end) THEN 'no_transcript'
         WHEN coalesce({_genome_range('s.chrom', 's.pos', 's.pos + length(s.ref) - 1')} <> s.ref, true) THEN 'ref_mismatch'
         WHEN {_genome_range('s.chrom', 's.pos - 5050', 's.pos + 5050')} IS NULL THEN 'window_length'
         WHEN length(s.ref) > 100 THEN 'ref_too_long' END AS skip_reason
  FROM sites s
),
scorable AS (
  SELECT c.chrom, c.pos, c.ref, c.alt, t.tx_name, t.tx_start, t.tx_end,
    CASE WHEN regexp_matches(c.alt, '[.*<>-]') THEN 'symbolic_alt' END AS skip_reason,
    NOT regexp_matches(c.alt, '[.*<>-]') AND NOT (length(c.ref) > 1 AND length(c.alt) > 1) AS score
  FROM site_checks c JOIN tx t ON t.chrom = c.chrom AND t.tx_start <= c.pos AND c.pos <= t.tx_end
  WHERE c.skip_reason IS NULL
)"""

SCORABILITY_CHECK_SQL = f"""WITH {_SITE_CTES}, {SCORABILITY_CTE}
SELECT chrom, pos, ref, alt, CAST(NULL AS VARCHAR) AS tx_name, skip_reason, false AS score FROM site_checks WHERE skip_reason IS NOT NULL
UNION ALL
SELECT chrom, pos, ref, alt, tx_name, skip_reason, score FROM scorable"""

ALLELE_SEQUENCES_SQL = f"""WITH {_SITE_CTES}, {SCORABILITY_CTE},
windows AS (
  SELECT p.*, {_genome_range('p.chrom', 'p.pos - 5050', 'p.pos + 5050')} AS seq FROM scorable p WHERE p.skip_reason IS NULL AND p.score
),
masked AS (
  SELECT *, least(greatest(tx_start - (pos - 5050), 0), 10101) AS l FROM windows
),
masked2 AS (
  SELECT *, least(greatest((pos + 5050) - tx_end, 0), 10101 - l) AS r FROM masked
),
refseq AS (
  SELECT chrom, pos, ref, alt, tx_name,
    repeat('N', CAST(l AS BIGINT)) || substr(seq, CAST(l + 1 AS BIGINT), CAST(10101 - l - r AS BIGINT)) || repeat('N', CAST(r AS BIGINT)) AS ref_seq
  FROM masked2
)
SELECT chrom, pos, ref, alt, tx_name, ref_seq,
  substr(ref_seq, 1, 5050) || alt || substr(ref_seq, 5050 + length(ref) + 1) AS alt_seq
FROM refseq"""

_FIRST_CTE = """
first_seen AS (
  SELECT chrom, pos, sref AS ref, salt AS alt, min(struct_pack(f := file_name, l := line_no, c := call_id)) AS o
  FROM relevant WHERE chrom IS NOT NULL AND pos IS NOT NULL AND sref IS NOT NULL AND salt IS NOT NULL
  GROUP BY chrom, pos, sref, salt
)"""


def _vcf_lines_sql(contig: str) -> str:
    return f"""
vcf_text AS (
  SELECT 0 AS sec, '' AS c, NULL AS f, NULL AS l, NULL AS k, '##fileformat=VCFv4.2' AS line
  UNION ALL
  SELECT DISTINCT 2, {contig}, NULL, NULL, NULL, '##contig=<ID=' || {contig} || '>' FROM first_seen
  UNION ALL
  SELECT 3, '', NULL, NULL, NULL, '#CHROM' || chr(9) || 'POS' || chr(9) || 'ID' || chr(9) || 'REF' || chr(9) || 'ALT' || chr(9) || 'QUAL' || chr(9) || 'FILTER' || chr(9) || 'INFO'
  UNION ALL
  SELECT 4, '', o.f, o.l, o.c, concat_ws(chr(9), {contig}, CAST(pos AS VARCHAR), '.', ref, alt, '.', '.', '.') FROM first_seen
)
SELECT row_number() OVER (ORDER BY sec, c, f, l, k) AS line_no, line FROM vcf_text"""


EXPORT_SITES_VCF_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {_FIRST_CTE}, {_vcf_lines_sql("'chr' || chrom")}"""

RESTYLE_SITES_FOR_GENOME_SQL = f"""WITH {VARIANT_KEYS_CTE}, {GENE_TOKENS_CTE}, {GENE_PANELS_CTE}, {ROW_PANELS_CTE}, {SITES_CTE},
style AS ({CONTIG_STYLE_SQL.strip()})
SELECT CASE WHEN st.style = 'chr' THEN (CASE WHEN s.chrom IN ('M', 'MT') THEN 'chrM' ELSE 'chr' || s.chrom END)
            WHEN st.style = 'plain' THEN (CASE WHEN regexp_replace(s.chrom, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(s.chrom, '^chr', '') END)
            ELSE s.chrom END AS chrom,
  s.pos, s.ref, s.alt
FROM sites s, style st"""

GENE_OVERLAP_CLUSTERS_SQL = """WITH RECURSIVE
links AS (
  SELECT DISTINCT a.gene AS g1, b.gene AS g2 FROM transcripts a JOIN transcripts b
    ON a.chrom = b.chrom AND a.tx_start + 1 <= b.tx_end AND b.tx_start + 1 <= a.tx_end
),
reach(gene, other) AS (
  SELECT DISTINCT gene, gene FROM transcripts
  UNION
  SELECT r.gene, l.g2 FROM reach r JOIN links l ON l.g1 = r.other
)
SELECT gene, min(other) AS cluster FROM reach GROUP BY gene"""

_ROW_COLUMNS = ["sample_id", "gene", "transcript", "variant", "chr", "coordinate", "ref", "alt", "variant_type", "genotype", "filters",
                "quality", "consequence", "hgvsc", "hgvsp", "allele_freq", "dbsnp_id", "read_depth", "alt_read_depth", "panel_category"]

DEDUPE_REPEATED_LINES_SQL = f"""
SELECT a.call_id, a.file_name, a.line_no FROM variant_rows a JOIN variant_rows b
  ON a.file_name = b.file_name AND a.line_no = b.line_no + 1
WHERE {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _ROW_COLUMNS)}"""



def _vcf_gene(info: str, alt: str) -> str:
    direct = []
    for k in ["Gene", "GENE", "SYMBOL", "HGNC"]:
        v = _info_value(info, k)
        first = _strip(f"split_part({v}, ',', 1)")
        direct.append(f"CASE WHEN {v} IS NOT NULL AND {v} <> chr(1) AND {v} <> '' THEN {first} END")
    gi = _info_value(info, "GENEINFO")
    symbol = _strip("split_part(t, ':', 1)")
    gi_text = f"CASE WHEN {gi} = chr(1) THEN '' ELSE coalesce({gi}, '') END"
    symbols = f"list_sort(list_distinct(list_transform(list_filter(string_split({gi_text}, '|'), lambda t: t <> ''), lambda t: {symbol})))"
    ann = _info_value(info, "ANN")
    ann_text = f"CASE WHEN {ann} = chr(1) THEN '' ELSE coalesce({ann}, '') END"
    records = f"list_transform(string_split({ann_text}, ','), lambda r: string_split(r, '|'))"
    picked = f"list_filter({records}, lambda p: len(p) > 3 AND ({alt} = '' OR p[1] = {alt}))"
    ann_genes = f"list_sort(list_distinct(list_filter(list_transform({picked}, lambda p: p[4]), lambda g: g <> '')))"
    return (f"coalesce({', '.join(direct)}, CASE WHEN len({symbols}) > 0 THEN array_to_string({symbols}, ',') END, "
            f"CASE WHEN len({ann_genes}) > 0 THEN array_to_string({ann_genes}, ',') END, '.')")


_ALT_I = "string_split(r.f[5], ',')[i]"

INGEST_VARIANT_VCF_SQL = f"""WITH {_vcf_records_cte()}, {_VCF_SAMPLES_CTE},
per_alt AS (
  SELECT r.file_name, r.line_no, CAST(i - 1 AS INTEGER) AS alt_index, r.f, s.samples,
    upper({_strip(_ALT_I)}) AS alt_u, upper({_strip('r.f[4]')}) AS ref_u
  FROM (SELECT *, generate_subscripts(string_split(f[5], ','), 1) AS i FROM vrec) r LEFT JOIN vcf_samples s USING (file_name)
),
calls AS (
  SELECT p.file_name, p.line_no, p.alt_index, j, p.samples[j] AS name,
    CASE WHEN len(p.f) > 8 AND list_position(string_split(p.f[9], ':'), 'GT') IS NOT NULL
         THEN string_split(p.f[9 + j], ':')[list_position(string_split(p.f[9], ':'), 'GT')] END AS gt
  FROM per_alt p, range(1, coalesce(len(p.samples), 0) + 1) r(j)
  WHERE j <= len(p.f) - 9
),
genotypes AS (
  SELECT file_name, line_no, alt_index, string_agg(name || ':' || gt, ';' ORDER BY j) FILTER (WHERE gt IS NOT NULL) AS g
  FROM calls GROUP BY ALL
)
SELECT p.file_name, p.line_no, p.alt_index, {_chrom('p.f[1]')} AS chrom, CAST({_strip('p.f[2]')} AS BIGINT) AS pos,
  p.ref_u AS ref, p.alt_u AS alt,
  CASE WHEN length(p.ref_u) = 1 AND length(p.alt_u) = 1 THEN 'SNV' WHEN length(p.alt_u) > length(p.ref_u) THEN 'insertion'
       WHEN length(p.alt_u) < length(p.ref_u) THEN 'deletion' ELSE 'substitution' END AS variant_type,
  {_vcf_gene('p.f[8]', 'p.alt_u')} AS gene,
  CASE WHEN coalesce(len(p.samples), 0) = 0 OR len(p.f) <= 9 THEN NULL ELSE coalesce(g.g, '.') END AS genotype,
  p.f[7] AS filters, p.f[6] AS quality, coalesce(nullif({_strip('p.f[3]')}, ''), '.') AS dbsnp_id
FROM per_alt p LEFT JOIN genotypes g USING (file_name, line_no, alt_index)"""


def all_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "ingest_variant_tsv": INGEST_VARIANT_TSV_SQL,
        "chromosomes_present": CHROMOSOMES_PRESENT_SQL,
        "candidate_keys": CANDIDATE_KEYS_SQL,
        "validate_variant_rows": VALIDATE_VARIANT_ROWS_SQL,
        "export_locus_list": EXPORT_LOCUS_LIST_SQL,
        "load_gene_panels": LOAD_GENE_PANELS_SQL,
        "annotate_panels": ANNOTATE_PANELS_SQL,
        "filter_clinically_relevant": FILTER_CLINICALLY_RELEVANT_SQL,
        "load_missense_scores": LOAD_MISSENSE_SCORES_SQL,
        "annotate_revel": ANNOTATE_REVEL_SQL,
        "panel_missense_slice": PANEL_MISSENSE_SLICE_SQL,
        "load_am_scores": LOAD_AM_SCORES_SQL,
        "annotate_alphamissense": ANNOTATE_ALPHAMISSENSE_SQL,
        "restrict_missense_to_candidates": RESTRICT_MISSENSE_TO_CANDIDATES_SQL,
        "late_step_events": LATE_STEP_EVENTS_SQL,
        "step_failure_rates": STEP_FAILURE_RATES_SQL,
        "step_durations": STEP_DURATIONS_SQL,
        "sample_status_from_log": SAMPLE_STATUS_FROM_LOG_SQL,
        "resume_failed_samples": RESUME_FAILED_SAMPLES_SQL,
        "contig_style": CONTIG_STYLE_SQL,
        "load_transcripts": LOAD_TRANSCRIPTS_SQL,
        "distinct_relevant_sites": DISTINCT_RELEVANT_SITES_SQL,
        "reference_mismatch_check": REFERENCE_MISMATCH_CHECK_SQL,
        "load_clinical_sites": LOAD_CLINICAL_SITES_SQL,
        "annotate_clinvar": ANNOTATE_CLINVAR_SQL,
        "load_population_sites": LOAD_POPULATION_SITES_SQL,
        "annotate_gnomad": ANNOTATE_GNOMAD_SQL,
        "restrict_population_to_candidates": RESTRICT_POPULATION_TO_CANDIDATES_SQL,
        "export_sites_vcf": EXPORT_SITES_VCF_SQL,
        "restyle_sites_for_genome": RESTYLE_SITES_FOR_GENOME_SQL,
    }
