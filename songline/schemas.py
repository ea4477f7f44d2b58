"""Record schemas of the raw zone, the processed zone and the analytics table."""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# The seven fields of a landed raw record; older files carry only five (no years).
RAW_RECORD = StructType([
    StructField("artist", StringType()),
    StructField("album", StringType()),
    StructField("album_recorded_year", LongType()),
    StructField("album_release_year", LongType()),
    StructField("track_title", StringType()),
    StructField("genius_url", StringType()),
    StructField("lyrics", StringType()),
])

# The five fields the ingest writes.
INGEST_RECORD = StructType([
    StructField("artist", StringType()),
    StructField("album", StringType()),
    StructField("track_title", StringType()),
    StructField("genius_url", StringType()),
    StructField("lyrics", StringType()),
])

# A raw record together with its landing metadata, as the raw_lyrics table stores it. Landing
# and fetch times are wall-clock UTC (TIMESTAMP_NTZ), so days and hours never depend on the
# session's time zone.
RAW_ZONE = StructType(RAW_RECORD.fields + [
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampNTZType()),
])

# The cleaned record: processed zone and analytics table.
CLEAN_RECORD = StructType([
    StructField("artist_name", StringType()),
    StructField("album_name", StringType()),
    StructField("track_title", StringType()),
    StructField("genius_url", StringType()),
    StructField("lyrics", StringType()),
])

RAW_ZONE_COLUMNS = [f.name for f in RAW_ZONE.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN_RECORD.fields]
