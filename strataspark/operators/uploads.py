"""Upload manifest and raw-delivery checks: versions of files, orphans, activity.

The manifest is small next to the picks, but nothing here assumes it: joins to the
picks go through the planner, which broadcasts the manifest side only when its
run-time size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataspark.functions.numeric import read_number

# ``<stem>_<YYYYMMDD>_<HHMMSS>.<ext>``: the stem names the deliverable.
FILE_NAME_SUFFIX = r"_[0-9]{8}_[0-9]{6}\.[^._/]+$"

# Where eastings and northings of a southern projection zone lie: from the first, below the second.
EASTING_RANGE_M = (100000.0, 900000.0)
NORTHING_RANGE_M = (1000000.0, 10000000.0)

PICK_CONTENT_COLUMNS = (
    "survey_name", "survey_line", "vertex", "segment_id", "easting", "northing",
    "latitude", "longitude", "elevation", "aem_dem", "depth", "depth_confidence",
    "boundary_name", "age_type", "remark",
)


def file_stem(file_name: str = "file_name"):
    return F.regexp_replace(F.col(file_name), FILE_NAME_SUFFIX, "")


def upload_log_dedup(uploads: DataFrame) -> DataFrame:
    """Collapse manifest entries logged more than once (identical rows)."""
    return uploads.dropDuplicates()


def _manifest(uploads: DataFrame) -> DataFrame:
    """One entry per upload_id (copies share every column) with its file stem."""
    return (
        uploads.select("upload_id", "file_name", "uploaded_at")
        .dropDuplicates(["upload_id"])
        .withColumn("file_stem", file_stem())
    )


def latest_upload_per_file(uploads: DataFrame) -> DataFrame:
    """Current version of every delivered file: latest upload per stem and version count."""
    latest = F.max(F.struct("uploaded_at", "upload_id"))
    return (
        _manifest(uploads)
        .groupBy("file_stem")
        .agg(latest.alias("__latest"), F.count_distinct("upload_id").alias("versions"))
        .select(
            "file_stem",
            F.col("__latest.upload_id").alias("upload_id"),
            F.col("__latest.uploaded_at").alias("uploaded_at"),
            "versions",
        )
    )


def current_uploads(uploads: DataFrame) -> DataFrame:
    """(upload_id, file_stem) of the latest version of every file."""
    return latest_upload_per_file(uploads).select("upload_id", "file_stem")


def file_versions(uploads: DataFrame) -> DataFrame:
    """Every version of every file with the version just before it (null for the first)."""
    w = Window.partitionBy("file_stem").orderBy("uploaded_at", "upload_id")
    return _manifest(uploads).withColumn("previous_upload_id", F.lag("upload_id").over(w))


def picks_per_upload(picks: DataFrame) -> DataFrame:
    """Row count per upload_id, pre-aggregated before any join."""
    return picks.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_picks(picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploads that delivered picks but are missing from the manifest, with row counts."""
    listed = uploads.select("upload_id").distinct()
    return picks_per_upload(picks).join(listed, "upload_id", "left_anti")


def unlisted_picks(picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """The raw picks of uploads that the manifest does not list, unchanged."""
    return picks.join(uploads.select("upload_id").distinct(), "upload_id", "left_anti").select(picks.columns)


def empty_uploads(uploads: DataFrame, picks: DataFrame) -> DataFrame:
    """Manifest entries whose file delivered no picks."""
    delivered = picks.select("upload_id").distinct()
    return (
        uploads.select("upload_id", "file_name", "uploaded_at")
        .dropDuplicates(["upload_id"])
        .join(delivered, "upload_id", "left_anti")
    )


def duplicate_raw_rows(picks: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (null equal to null), with their size.

    Rows of one upload and record number are told apart by which columns are null and two
    64-bit hashes of the others, so only these numbers are shuffled, not the texts. They are
    counted within each task first, which keeps a large group of copies small.
    """
    names = [F.col(f"`{name}`") for name in picks.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in names])
    hashes = [F.xxhash64(F.lit(seed), nulls, *names).alias(f"__hash{seed}") for seed in (1, 2)]
    return (
        picks.groupBy("upload_id", "record_no", *hashes)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("upload_id", "record_no", "copies")
    )


def _name_key(c):
    """Survey name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_survey_names(picks: DataFrame, surveys: DataFrame) -> DataFrame:
    """Survey names in the picks missing from the catalogue, with a likely catalogue match.

    The suggestion is the catalogue name equal after trimming white space and ignoring
    case (the smallest one if several).
    """
    names = picks.where(F.col("survey_name").isNotNull()).groupBy("survey_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    catalog = surveys.select("survey_name").distinct()
    unmatched = names.join(catalog, "survey_name", "left_anti")
    suggestions = catalog.groupBy(_name_key(F.col("survey_name")).alias("__key")).agg(
        F.min("survey_name").alias("catalog_match")
    )
    return (
        unmatched.withColumn("__key", _name_key(F.col("survey_name")))
        .join(suggestions, "__key", "left")
        .select("survey_name", "n_rows", "catalog_match")
    )


def add_catalogue_entry(rows: DataFrame, surveys: DataFrame, columns: tuple[str, ...], out: str = "entry") -> DataFrame:
    """Add the catalogue entry of each row's survey: a struct of its ``survey_name`` and ``columns``.

    That is the entry of exactly this name, else the one that ``unmatched_survey_names``
    suggests, else null.
    """
    entries = surveys.select("survey_name", F.struct("survey_name", *columns).alias("__same"))
    alike = surveys.groupBy(_name_key(F.col("survey_name")).alias("__key")).agg(
        F.min_by(F.struct("survey_name", *columns), "survey_name").alias("__alike")
    )
    keyed = rows.withColumn("__key", _name_key(F.col("survey_name")))
    found = keyed.join(entries, "survey_name", "left").join(alike, "__key", "left")
    return found.select(*[rows[c] for c in rows.columns], F.coalesce("__same", "__alike").alias(out))


def survey_upload_activity(uploads: DataFrame, picks: DataFrame) -> DataFrame:
    """Files and picks arriving per UTC calendar day of upload."""
    manifest = _manifest(uploads).select("upload_id", utc_date(F.col("uploaded_at")).alias("upload_day"))
    counts = picks_per_upload(picks)
    return (
        manifest.join(counts, "upload_id", "left")
        .groupBy("upload_day")
        .agg(
            F.count_distinct("upload_id").alias("uploads"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("picks"),
        )
    )


def utc_date(ts):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def survey_upload_latency(surveys: DataFrame, picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Days from the end of acquisition to the first upload of each catalogued survey."""
    survey_uploads = picks.select("survey_name", "upload_id").where(
        F.col("survey_name").isNotNull()
    ).distinct()
    manifest = _manifest(uploads).select("upload_id", "uploaded_at")
    firsts = (
        survey_uploads.join(manifest, "upload_id", "inner")
        .groupBy("survey_name")
        .agg(F.min("uploaded_at").alias("first_upload_at"), F.count_distinct("upload_id").alias("n_uploads"))
    )
    return surveys.select("survey_name", "flown_to").join(firsts, "survey_name", "inner").select(
        "survey_name",
        "first_upload_at",
        "n_uploads",
        F.datediff(utc_date(F.col("first_upload_at")), F.col("flown_to")).alias("latency_days"),
    )


def confidence_mix_by_survey(picks: DataFrame) -> DataFrame:
    """Counts and share of H, M, L and other confidence codes per survey, before cleaning."""
    code = F.col("depth_confidence")
    return (
        picks.groupBy("survey_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(code == "H").alias("n_high"),
            F.count_if(code == "M").alias("n_medium"),
            F.count_if(code == "L").alias("n_low"),
        )
        .withColumn("n_other", F.col("n_rows") - F.col("n_high") - F.col("n_medium") - F.col("n_low"))
        .withColumn("high_share", F.col("n_high") / F.col("n_rows"))
    )


def plausible_position(
    easting: Column,
    northing: Column,
    easting_range: tuple[float, float] = EASTING_RANGE_M,
    northing_range: tuple[float, float] = NORTHING_RANGE_M,
) -> Column:
    """Whether a position can lie in a southern projection zone; null where a coordinate is."""
    return (
        (easting >= F.lit(easting_range[0])) & (easting < F.lit(easting_range[1]))
        & (northing >= F.lit(northing_range[0])) & (northing < F.lit(northing_range[1]))
    )


def implausible_positions(
    picks: DataFrame,
    easting_range: tuple[float, float] = EASTING_RANGE_M,
    northing_range: tuple[float, float] = NORTHING_RANGE_M,
) -> DataFrame:
    """Raw picks whose readable position cannot lie in the projection zone.

    ``swapped`` when exchanging easting and northing would make the position plausible,
    otherwise ``out_of_range``. Unreadable, null and NaN coordinates are not listed.
    """
    e = read_number("easting", picks.schema["easting"].dataType)
    n = read_number("northing", picks.schema["northing"].dataType)

    def plausible(x, y):
        return plausible_position(x, y, easting_range, northing_range)

    read = picks.select("upload_id", "record_no", "survey_name", e.alias("easting"), n.alias("northing"))
    readable = read.where(
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
        & ~F.isnan("easting") & ~F.isnan("northing")
    )
    x, y = F.col("easting"), F.col("northing")
    return readable.where(~plausible(x, y)).withColumn(
        "issue", F.when(plausible(y, x), F.lit("swapped")).otherwise(F.lit("out_of_range"))
    )


def reupload_pick_changes(picks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Picks kept, added and removed by every re-upload against the version before it.

    A version's contents are its distinct picks over every column but the provenance
    ones. Each pick is tagged as the current side of its own version and as the
    previous side of the next version of its file (a broadcast-sized tag list per
    upload), then one grouping on (version, content) with map-side combine both
    removes exact repeats and tells kept from added and removed; no rows are paired.
    """
    versions = file_versions(uploads).select("upload_id", "file_stem", "previous_upload_id")
    later = versions.where(F.col("previous_upload_id").isNotNull())
    tag = F.struct(F.col("version_id"), F.col("cur"), F.col("prev"))
    tags = (
        later.select("upload_id", F.col("upload_id").alias("version_id"), F.lit(1).alias("cur"), F.lit(0).alias("prev"))
        .unionByName(later.select(F.col("previous_upload_id").alias("upload_id"), F.col("upload_id").alias("version_id"),
                                  F.lit(0).alias("cur"), F.lit(1).alias("prev")))
        .groupBy("upload_id")
        .agg(F.collect_list(tag).alias("tags"))
    )
    content_cols = [c for c in PICK_CONTENT_COLUMNS if c in picks.columns]
    tagged = (
        picks.select("upload_id", *content_cols)
        .join(tags, "upload_id", "inner")
        .select(*content_cols, F.inline("tags"))
        .groupBy("version_id", *content_cols)
        .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    )
    changes = tagged.groupBy("version_id").agg(
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 1)).alias("rows_kept"),
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("rows_added"),
        F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("rows_removed"),
    )
    return (
        later.join(changes, later.upload_id == changes.version_id, "left")
        .select(
            later.upload_id,
            "file_stem",
            "previous_upload_id",
            F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
            F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
            F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        )
    )


# --- reference SQL (DuckDB dialect) over views depth_picks, uploads and surveys ---------

_MANIFEST_SQL = r"""
SELECT DISTINCT upload_id, file_name, uploaded_at,
       regexp_replace(file_name, '_[0-9]{8}_[0-9]{6}\.[^._/]+$', '') AS file_stem
FROM uploads"""

LATEST_UPLOAD_PER_FILE_SQL = f"""
WITH m AS ({_MANIFEST_SQL})
SELECT file_stem, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id, max(uploaded_at) AS uploaded_at,
       CAST(count(DISTINCT upload_id) AS BIGINT) AS versions
FROM m GROUP BY file_stem"""

UPLOAD_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM uploads"

ORPHAN_PICKS_SQL = """
SELECT upload_id, CAST(count(*) AS BIGINT) AS n_rows FROM depth_picks
WHERE upload_id NOT IN (SELECT upload_id FROM uploads) GROUP BY upload_id"""

EMPTY_UPLOADS_SQL = """
SELECT DISTINCT upload_id, file_name, uploaded_at FROM uploads
WHERE upload_id NOT IN (SELECT upload_id FROM depth_picks)"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT upload_id, record_no, CAST(count(*) AS BIGINT) AS copies FROM depth_picks
GROUP BY upload_id, record_no, survey_name, survey_line, vertex, segment_id, easting, northing,
  latitude, longitude, elevation, aem_dem, depth, depth_confidence, boundary_name, age_type, remark
HAVING count(*) >= 2"""

UNMATCHED_SURVEY_NAMES_SQL = r"""
WITH names AS (
  SELECT survey_name, CAST(count(*) AS BIGINT) AS n_rows FROM depth_picks
  WHERE survey_name IS NOT NULL AND survey_name NOT IN (SELECT survey_name FROM surveys)
  GROUP BY survey_name
), cat AS (
  SELECT lower(regexp_replace(survey_name, '^\s+|\s+$', '', 'g')) AS k, min(survey_name) AS catalog_match
  FROM surveys GROUP BY 1
)
SELECT n.survey_name, n.n_rows, c.catalog_match
FROM names n LEFT JOIN cat c ON lower(regexp_replace(n.survey_name, '^\s+|\s+$', '', 'g')) = c.k"""

#: Every stored survey name of the picks with its catalogue entry, for use as a subquery.
CATALOGUE_ENTRIES_SQL = r"""
SELECT n.survey_name AS stored_name, s.* FROM (SELECT DISTINCT survey_name FROM depth_picks) n
JOIN surveys s ON s.survey_name = coalesce(
  (SELECT max(x.survey_name) FROM surveys x WHERE x.survey_name = n.survey_name),
  (SELECT min(x.survey_name) FROM surveys x
   WHERE lower(regexp_replace(x.survey_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(n.survey_name, '^\s+|\s+$', '', 'g'))))"""

SURVEY_UPLOAD_ACTIVITY_SQL = f"""
WITH m AS ({_MANIFEST_SQL}), c AS (SELECT upload_id, count(*) AS n FROM depth_picks GROUP BY upload_id)
SELECT CAST(timezone('UTC', m.uploaded_at) AS DATE) AS upload_day, CAST(count(DISTINCT m.upload_id) AS BIGINT) AS uploads,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS picks
FROM m LEFT JOIN c ON m.upload_id = c.upload_id GROUP BY 1"""

SURVEY_UPLOAD_LATENCY_SQL = f"""
WITH m AS ({_MANIFEST_SQL}),
su AS (SELECT DISTINCT p.survey_name, p.upload_id, m.uploaded_at FROM depth_picks p JOIN m ON p.upload_id = m.upload_id),
f AS (SELECT survey_name, min(uploaded_at) AS first_upload_at, CAST(count(DISTINCT upload_id) AS BIGINT) AS n_uploads
      FROM su GROUP BY survey_name)
SELECT s.survey_name, f.first_upload_at, f.n_uploads,
       CAST(CAST(timezone('UTC', f.first_upload_at) AS DATE) - s.flown_to AS INTEGER) AS latency_days
FROM surveys s JOIN f ON s.survey_name = f.survey_name"""

CONFIDENCE_MIX_BY_SURVEY_SQL = """
SELECT survey_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE depth_confidence = 'H') AS BIGINT) AS n_high,
       CAST(count(*) FILTER (WHERE depth_confidence = 'M') AS BIGINT) AS n_medium,
       CAST(count(*) FILTER (WHERE depth_confidence = 'L') AS BIGINT) AS n_low,
       CAST(count(*) FILTER (WHERE depth_confidence IS NULL OR depth_confidence NOT IN ('H', 'M', 'L')) AS BIGINT)
         AS n_other,
       count(*) FILTER (WHERE depth_confidence = 'H') / count(*) AS high_share
FROM depth_picks GROUP BY survey_name"""


def _implausible_sql() -> str:
    from strataspark.operators.cleaning import sql_number

    def ok(x: str, y: str) -> str:
        return f"({x} >= 100000 AND {x} < 900000 AND {y} >= 1000000 AND {y} < 10000000)"

    return f"""
WITH r AS (SELECT upload_id, record_no, survey_name, {sql_number('easting')} AS easting,
                  {sql_number('northing')} AS northing FROM depth_picks)
SELECT *, CASE WHEN {ok('northing', 'easting')} THEN 'swapped' ELSE 'out_of_range' END AS issue
FROM r WHERE easting IS NOT NULL AND northing IS NOT NULL AND NOT isnan(easting) AND NOT isnan(northing)
  AND NOT {ok('easting', 'northing')}"""


IMPLAUSIBLE_POSITIONS_SQL = _implausible_sql()

_CONTENT = ", ".join(PICK_CONTENT_COLUMNS)

REUPLOAD_PICK_CHANGES_SQL = f"""
WITH m AS ({_MANIFEST_SQL}),
v AS (SELECT upload_id, file_stem,
             lag(upload_id) OVER (PARTITION BY file_stem ORDER BY uploaded_at, upload_id) AS previous_upload_id FROM m),
c AS (SELECT DISTINCT upload_id, {_CONTENT} FROM depth_picks WHERE upload_id IN (SELECT upload_id FROM m)),
cur AS (SELECT v.upload_id AS vid, {_CONTENT} FROM v JOIN c ON c.upload_id = v.upload_id
        WHERE v.previous_upload_id IS NOT NULL),
prev AS (SELECT v.upload_id AS vid, {_CONTENT} FROM v JOIN c ON c.upload_id = v.previous_upload_id),
kept AS (SELECT vid, count(*) AS n FROM (SELECT * FROM cur INTERSECT SELECT * FROM prev) GROUP BY vid),
ncur AS (SELECT vid, count(*) AS n FROM cur GROUP BY vid),
nprev AS (SELECT vid, count(*) AS n FROM prev GROUP BY vid)
SELECT v.upload_id, v.file_stem, v.previous_upload_id,
       CAST(coalesce(kept.n, 0) AS BIGINT) AS rows_kept,
       CAST(coalesce(ncur.n, 0) - coalesce(kept.n, 0) AS BIGINT) AS rows_added,
       CAST(coalesce(nprev.n, 0) - coalesce(kept.n, 0) AS BIGINT) AS rows_removed
FROM v LEFT JOIN kept ON kept.vid = v.upload_id LEFT JOIN ncur ON ncur.vid = v.upload_id
     LEFT JOIN nprev ON nprev.vid = v.upload_id
WHERE v.previous_upload_id IS NOT NULL"""
