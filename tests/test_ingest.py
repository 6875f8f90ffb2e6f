"""Tests for raw poll ingestion. All dumps and captures, including malformed ones, are synthetic."""

from fleetpulse import Catalog
from fleetpulse.config import CustomQuery
from fleetpulse.operators import custom, hosts, readings, replication, schema, snapshots
from tests.building import make_df, collect_sorted

CATALOG = Catalog(
    {
        "concurrent_insert": "setting",
        "delay_key_write": "setting",
        "max_join_size": "setting",
        "os_cpu_user": "counter",
        "questions": "counter",
    }
)


def make_dump(spark, lines):
    """Build one poll's dump from (kind, name, value) lines, duplicated to simulate redelivery."""
    rows = [("db", 0, line_number, *line) for line_number, line in enumerate(lines)]
    return make_df(spark, "variable_dumps", rows + rows)


def run_parser_cases(spark, parser, file_name, cases):
    """Run `parser` on each input text in `cases` and return the parsed values keyed by input."""
    rows = [("db", i, file_name, content) for i, content in enumerate(cases)]
    parsed = collect_sorted(
        parser(make_df(spark, "os_captures", rows + rows + [("db", 99, "other", "1")]))
    )
    return dict(zip(cases, (row[2:] for row in parsed), strict=True))


def test_status_names_are_normalized_and_last_duplicate_is_kept(spark):
    names = [
        "Ssl_accepts",
        "NDB_x",
        "ndbinfo",
        "Rpl_status",
        "rpl_status2",
        "last_query_cost\t",
    ]
    lines = [("status", name, "1") for name in names]
    lines += [
        ("status", " Uptime\r\n", "5"),
        ("status", "UPTIME", None),
        ("Status", "other", "1"),
    ]
    assert collect_sorted(
        readings.extract_status_values(make_dump(spark, lines)), "name raw_value"
    ) == [
        ("ndbinfo", "1"),
        ("rpl_status2", "1"),
        ("uptime", None),
    ]


def test_only_catalogued_settings_and_attributes_are_kept(spark):
    lines = [
        ("variables", name, " x ") for name in ("Max_Join_Size", "DataDir", "questions")
    ]
    settings_df = readings.extract_setting_values(make_dump(spark, lines), CATALOG)
    assert collect_sorted(settings_df, "name is_attribute raw_value") == [
        ("datadir", True, " x "),
        ("max_join_size", False, " x "),
    ]


def test_raw_values_are_parsed_as_integers_or_flagged(spark):
    accepted = {
        " ON\r": 1,
        "Not started": 0,
        "DEMAND": 2,
        "2.5": 3,
        "-2.5": -3,
        "2." + "4" + "9" * 60: 2,
        "0" * 50 + "7": 7,
        "9" * 20: 10**20 - 1,
    }
    rejected = ["9" * 20 + ".5", "1" * 45, "all", "auto"]
    rejected += ["+1", "1e3", "1.", ".5", "1 2", "٣", "16M"]
    expected = {text: (value, "ok") for text, value in accepted.items()}
    expected |= dict.fromkeys(rejected, (None, "rejected"))
    expected |= dict.fromkeys([None, "", " \t"], (None, "empty"))
    lines = [("status", f"v{i}", text) for i, text in enumerate(expected)]
    actual = collect_sorted(
        readings.extract_readings(make_dump(spark, lines), CATALOG),
        "raw_value reading outcome",
    )
    assert {text: tuple(result) for text, *result in actual} == expected


def test_settings_use_own_enum_mappings_and_override_status_lines(spark):
    lines = [
        ("variables", "concurrent_insert", "ALWAYS"),
        ("variables", "delay_key_write", "ALL"),
        ("status", "delay_key_write", "7"),
    ]
    readings_df = readings.extract_readings(make_dump(spark, lines), CATALOG)
    assert collect_sorted(readings_df, "name reading") == [
        ("concurrent_insert", 2),
        ("delay_key_write", 2),
    ]


def test_polls_are_assembled_only_from_matching_fragments(spark):
    max_uint64 = str(2**64 - 1)
    lines = [
        ("db", 0.2, 1, "status", "questions", max_uint64),
        ("db", 0.2, 2, "variables", "max_join_size", max_uint64),
        ("db", 0.2, 3, "status", "os_cpu_user", "1"),
        ("db", 0.7, 1, "status", "questions", "8"),
        ("db", 5, 1, "status", "ssl_accepts", "8"),
    ]
    readings_df = readings.extract_readings(
        make_df(spark, "variable_dumps", lines), CATALOG
    )
    cpu_rows = [("db", 0.7, "os_cpu_user", 44), ("elsewhere", 0.7, "os_cpu_user", 45)]
    fragment_df = make_df(
        spark, "source string, ts timestamp, name string, reading bigint", cpu_rows
    )
    polls_df = snapshots.assembled(readings_df, CATALOG.metrics, fragment_df)
    columns = "ts max_join_size os_cpu_user questions"
    assert collect_sorted(polls_df, columns) == [
        (0.2, 2**64 - 1, None, None),
        (0.7, None, 44, 8),
        (5, None, None, None),
    ]
    assert collect_sorted(
        snapshots.deduplicate_polls(polls_df), "ts poll_ts questions"
    ) == [
        (0, 0.2, None),
        (5, 5, None),
    ]
    rejected_df = readings.get_rejected_readings(readings_df, CATALOG.metrics)
    assert collect_sorted(rejected_df, "name raw_value reason") == [
        ("questions", max_uint64, "too_large")
    ]


def test_os_captures_yield_one_row_per_poll_despite_conflicting_duplicates(spark):
    files = [
        ("loadavg", "1.5"),
        ("loadavg", "2.5"),
        ("meminfo", "Active: 7"),
        ("vmstat", "3"),
    ]
    captures_df = make_df(spark, "os_captures", [("db", 0, *file) for file in files])
    metrics = "os_cpu_user os_loadavg_millis os_mem_active_kb os_page_ins"
    assert collect_sorted(hosts.parse_os_metrics(captures_df), metrics) == [
        (None, 2500, 7, None)
    ]


def test_cpu_tick_parsing_is_all_or_nothing(spark):
    all_nulls = (None,) * 5
    cases = {
        "cpu  1 2 3 4 5\ncpu0 1\ncpu1\nCPU2 1\n cpu3 1\nx\rcpu4 1\ncpu5": (
            1,
            2,
            3,
            4,
            2,
        ),
        " \tcpu 1 2\x0b3 4": (1, 2, 3, 4, 0),
        "cpu 1 2 3\n4\ncpu0 1\n": all_nulls,
        "cpu 1 2 3 4x": all_nulls,
        f"cpu 1 2 3 {'9' * 19}": all_nulls,
        "\ncpu 1 2 3 4": all_nulls,
        "": all_nulls,
        None: all_nulls,
    }
    assert run_parser_cases(spark, hosts.cpu_ticks, "stat", cases) == cases


def test_load_average_is_parsed_as_fixed_point(spark):
    cases = {"2.01 1.00": (2010,), " 3.": (3000,), "0.12399\n": (123,), "7": (7000,)}
    cases |= dict.fromkeys(["\n1.5", "1.5x", ".5", "-1", "9" * 16, "", None], (None,))
    assert run_parser_cases(spark, hosts.load_average, "loadavg", cases) == cases


def test_meminfo_parsing_matches_full_names_and_keeps_last_valid_line(spark):
    cases = {
        "MemTotal: 1 kB\nActive(anon): 2\nInactive: 3\n MEM:FREE 4": (
            1,
            4,
            None,
            None,
            None,
        ),
        "Active: 1\nActive: 2 kB\nActive: x\nSwapTotal:\n5\nSwapFree:6": (
            (None, None, 2, None, None)
        ),
        None: (None,) * 5,
    }
    assert run_parser_cases(spark, hosts.memory_sizes, "meminfo", cases) == cases


def test_paging_counter_parsing_is_all_or_nothing(spark):
    valid_vmstat = "pgpgin 1\npgpgout 2\npgpgoutclean 9\npswpin 3\n pswpout\t4 x\n"
    cases = {valid_vmstat: (1, 2, 3, 4), valid_vmstat + "pgpgin 7": (7, 2, 3, 4)}
    cases |= dict.fromkeys(
        [valid_vmstat + "pswpin\n5", valid_vmstat.upper(), "pgpgin 1", None],
        (None,) * 4,
    )
    assert run_parser_cases(spark, hosts.paging_counters, "vmstat", cases) == cases


def test_directory_maps_to_longest_matching_mount_point(spark):
    mounts = [("/", 1000, 300, 250), ("/srv/db", 100, 50, 50), ("/tmp", 0, 0, 0)]
    stats_df = make_df(
        spark, "mount_stats", [("db", 0, *mount) for mount in mounts * 2]
    )
    datadir_lines = [
        ("variables", "datadir", "/srv/db"),
        ("variables", " DATADIR", "/srv/db2/main"),
    ]
    usage_df = hosts.compute_disk_usage(
        stats_df, make_dump(spark, [*datadir_lines, ("variables", "tmpdir", "/tmp")])
    )
    assert collect_sorted(usage_df, "path_role path mount usage_percent") == [
        ("datadir", "/srv/db2/main", "/", 74),
        ("root", "/", "/", 74),
        ("tmpdir", "/tmp", "/tmp", None),
    ]


def test_replication_roles_populate_only_their_own_columns(spark):
    rows = [
        ("db", 0, "master", "log.v2.bin.000042", 7, None, 1, 1, 1, 1, 1),
        ("db", 1, "master", "binlog.4\n", 8, None, None, None, None, None, None),
        ("db", 1, "replica", "binlog.9", 9, "hub", 1, 2, 3, 4, None),
    ]
    metrics_df = replication.extract_replication_metrics(
        make_df(spark, "replication_dumps", rows * 2)
    )
    assert collect_sorted(metrics_df) == [
        ("db", 0, 7, 42, None, None, None, None, None),
        ("db", 1, 8, None, 1, 2, 3, 4, None),
    ]


def test_custom_query_result_must_be_numeric_scalar(spark):
    cases = [
        ([[" -2.7\n"]], ("ok", -2, 5)),
        ([[None]], ("ok", None, 5)),
        (None, ("failed", None, None)),
        *(
            (shape, ("bad_shape", None, None))
            for shape in ([], [None], [[]], [["1", "2"]])
        ),
        *(
            ([[text]], ("not_number", None, None))
            for text in ("", "1.", "9" * 19, "many")
        ),
    ]
    rows = [("db", i, 1, result, 5) for i, (result, _) in enumerate(cases)]
    results_df = make_df(
        spark, "custom_results", rows * 2 + [("db", 0, n, [["1"]], 5) for n in (2, 3)]
    )
    validated_df = custom.validate_results(
        results_df, [CustomQuery(1), CustomQuery(2, enabled=False)]
    )
    assert [row[3:] for row in collect_sorted(validated_df)] == [
        expected for _, expected in cases
    ]


def test_metric_discovery_skips_invalid_column_names(spark):
    names = ["Fresh", "ts", "two words", "questions_diff", "grain", "Ssl_accepts"]
    dump_df = make_dump(spark, [("status", name, "1") for name in names])
    target_catalog = schema.wanted_metrics(
        CATALOG, schema.discover_reported_metrics(dump_df), [CustomQuery(6)]
    )
    added = {"fresh", "questions_diff$", "grain$", "custom_6", "custom_6_time"}
    assert set(target_catalog.metrics) - set(CATALOG.metrics) == added
