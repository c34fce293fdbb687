"""Input tables and their declared schemas. Each table is stored as Parquet at ``<data_dir>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import folders

_ENDPOINTS_TYPE = "array<struct<connections: array<string>>>"
_TRAFFIC_RULE_TYPE = "struct<delay_ms: int, loss_ratio: double, bandwidth: double>"

SCHEMAS = {
    # Raw business locations from a public registry, one JSON record per row.
    "registry_records": "record_no bigint, fetched_at timestamp, body string",
    # Raw pages of a company directory, one row per fetch.
    "listing_pages": """
        fetch_id bigint, location_slug string, page_no int, fetched_at timestamp, status_code int, html string
    """,
    # CSV files of country indicators, one row per line.
    "country_lines": "line_id bigint, file_name string, line_no int, line string",
    # Free-text documents.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Service logs. Rows with the same entry_id are redelivered duplicates.
    "log_entries": """
        entry_id bigint, project_id string, service string, log_name string,
        logged_at timestamp, received_at timestamp, severity string,
        http_request struct<
            request_method: string, status: int, request_url: string, latency_ms: double, remote_ip: string
        >,
        text_payload string
    """,
    # Time series. Rows with the same point_id are redelivered duplicates.
    "metric_points": """
        point_id bigint, resource_name string, metric_type string, metric_kind string,
        point_time timestamp, received_at timestamp, reading double
    """,
    # CDC events from the source databases. Rows with the same change_seq are redelivered duplicates.
    "row_changes": """
        change_seq bigint, db_name string, table_name string, row_key string, change_type string,
        source_ts timestamp, received_at timestamp, payload string
    """,
    # Column definitions of the source tables.
    "column_catalog": """
        column_path string, table_name string, column_name string, ordinal_position int, data_type string,
        max_length int, num_precision int, num_scale int, enum_values array<string>,
        is_nullable boolean, is_primary_key boolean
    """,
    # Results of list API calls; a higher list_pos is newer. Columns from machine onward are specific to one resource kind.
    "cloud_resources": f"""
        list_pos bigint, name string, kind string, parent string, feed string,
        display_name string, description string, state string, deprecated struct<state: string>,
        soft_deleted boolean, create_time timestamp, expire_usec bigint, ttl_seconds int,
        labels map<string, string>,
        machine struct<guest_cpus: int, memory_mb: bigint>,
        environment string,
        upgrade_info struct<upgrade_state: string>,
        quotas array<struct<metric: string, quota_limit: double, quota_usage: double>>,
        zones array<struct<zone_id: string, rack_types: map<string, string>>>,
        route struct<dest_range: string, direction: string, imported: boolean>,
        share_settings struct<share_type: string, project_map: map<string, string>>,
        backup_spec struct<full_spec: struct<keep_days: int>, incremental_spec: struct<keep_days: int>>,
        lb_targets array<struct<ip_configs: array<struct<ip_address: string, ports: array<int>>>>>,
        content string,
        packages array<struct<name: string, versions: array<struct<version: string, revision: string>>>>,
        base_images array<struct<distance: int, url: string>>,
        endpoints {_ENDPOINTS_TYPE},
        allowed_clients array<struct<network: string, cidr: string, mount: string>>,
        members array<string>,
        firewall struct<priority: string, effect: string, source_range: string>,
        annotation struct<
            store: string, record_name: string,
            findings: array<struct<info_type: string, start_pos: int, end_pos: int>>
        >,
        up_rule {_TRAFFIC_RULE_TYPE},
        down_rule {_TRAFFIC_RULE_TYPE},
        methods array<struct<
            is_list: boolean, resource_arg: boolean, flattened: boolean, pageable: boolean, page_size: boolean
        >>
    """,
    # User-submitted commands, to be applied in request_id order.
    "api_requests": f"""
        request_id bigint, submitted_at timestamp, verb string, target string, argument string,
        display_name string, description string, clear_description boolean,
        update_labels map<string, string>, remove_labels array<string>, names array<string>,
        endpoints {_ENDPOINTS_TYPE},
        client_keys array<struct<network: string, cidr: string>>,
        row_ref struct<db_name: string, table_name: string, row_key: string>, row_data map<string, string>
    """,
    # Configuration history, one row per asset version.
    "asset_versions": """
        version_id bigint, asset_name string, asset_type string, update_time timestamp,
        received_at timestamp, deleted boolean, body string
    """,
    # Long-running operations, one row per poll.
    "cloud_operations": """
        poll_id bigint, name string, verb string, target string, done boolean,
        error struct<code: int, message: string, details: array<struct<reason: string>>>,
        metadata array<struct<attribute: string, setting: string>>,
        queued_ms bigint, create_time string, end_time string
    """,
    # Listings of an object store and its replica; an object's highest revision is the live one.
    "storage_objects": """
        revision bigint, site string, bucket_name string, object_path string, size_bytes bigint,
        md5_hex string, mtime bigint, posix struct<uid: int, gid: int, file_mode: string>,
        metadata map<string, string>, content string
    """,
    # Intervals during which alert policies are silenced; a snooze's highest revision is the current one.
    "alert_snoozes": """
        revision bigint, snooze_name string, display_name string, policies array<string>,
        resource_filter struct<zone: string, instance_id: string>, start_time timestamp, end_time timestamp
    """,
    # Lifecycle events of CDC streams: create, start, pause, drain, fail and update.
    "stream_events": "event_id bigint, stream_name string, event_time timestamp, action string, db_name string",
}

# Key columns for source rows and time series, and ordering columns for row changes and asset versions.
ROW_KEY = ("db_name", "table_name", "row_key")
SERIES_KEY = ("resource_name", "metric_type")
CHANGE_ORDER = ("source_ts", "change_seq")
VERSION_ORDER = ("update_time", "version_id")

# Typical Parquet row group size. Files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 2**20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input table to parallelize expensive per-row work.

    A table smaller than one row group would be read by a single task, so it is repartitioned across
    all cores, by ``keys`` if any are given. Larger tables and streams are returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if df.isStreaming or len(files := df.inputFiles()) >= parallelism:
        return df
    is_small = (
        sum(folders.get_size_in_bytes(spark, unquote(uri)) for uri in files)
        < ROW_GROUP_BYTES
    )
    return df.repartition(parallelism, *keys) if is_small else df
