"""Test the XML readers against a reference parser. All XML here is synthetic, and much is deliberately malformed."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.by_hand import parsed_alone, parse_xml_document, parse_records
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    read_report_rows,
    read_stored_files,
    read_stored_rows,
    to_tuples,
)
from threadmill.functions.layout import (
    CLOSING_DELIMITERS,
    DAMAGED,
    DOUBTFUL,
    PLAIN,
    PROLOG_MARKUP,
    RecordLineStats,
    classify_layout,
)
from threadmill.functions.line_batch import LineBatch
from threadmill.operators import xml_documents, xml_lines
from threadmill.operators.xml_layouts import detect_file_layouts, with_layout_flags
from threadmill.plans.load import load_xml_files
from threadmill.plans.queries import xml_paths_to_table


def parse_batch(lines: list[str]) -> list[dict | str]:
    """Return each line's attributes, or its kind if the line is not a record."""
    batch = LineBatch(
        pa.array(lines, pa.string()), pa.array([True] * len(lines), pa.bool_())
    )
    return [
        (
            {name: batch.values(name)[index].as_py() for name in names}
            if kind == "record"
            else kind
        )
        for index, (kind, names) in enumerate(
            zip(batch.kinds().to_pylist(), batch.names().to_pylist())
        )
    ]


@pytest.mark.parametrize(
    "line, expected",
    [
        ('<row Tags="&lt;a&gt;&#xA;é" />', {"Tags": "<a>\né"}),
        ('<row Tags=" x " Empty="" />', {"Tags": " x ", "Empty": ""}),
        (
            '<row Tags="&amp;lt; &#38;gt; &#x1F600;" />',
            {"Tags": "&lt; &gt; \U0001f600"},
        ),
        ('<row Tags="a\tb&#9;c" />', {"Tags": "a b\tc"}),
        ('<row Title="x Id=" Tags="y" />', {"Title": "x Id=", "Tags": "y"}),
        ("\t<row Id = '\"1\"'/>  ", {"Id": '"1"'}),
        ('<row id="1" Id="2" />', {"id": "1", "Id": "2"}),
        ('\ufeff<other Id="4"/>', {"Id": "4"}),
        ('<row Id="5">text<row Id="6"/></row>', {"Id": "5"}),
        ("<row/>", {}),
        ('<row Id="6" Unused="a & b" />', "malformed"),
        ('<row Id="7" Tags="cut', "malformed"),
        ('<row Tags="&#x0B;" />', "malformed"),
        ('<row Tags="\x08" />', "malformed"),
        ('<row Tags="\ufffe" />', "malformed"),
        ('<row Tags="&nbsp;" />', "malformed"),
        ('<row Id="10" Tags="x" Id="11" />', "malformed"),
        ('<row Id="12"/><row Id="13"/>', "malformed"),
        ('<row Id="14"/> junk', "malformed"),
        ("<row Id=7 />", "malformed"),
        ("<row>", "malformed"),
        ("</row>", "malformed"),
        ("<posts></posts>", "malformed"),
        ('<posts version="1">', "malformed"),
        ("<\0r\0o\0w\0/\0>\0", "malformed"),
        (" \t", "envelope"),
        ('\ufeff<?xml version="1.0" encoding="utf-8"?>', "envelope"),
        ("<rows>", "envelope"),
        (" </posts > ", "envelope"),
        ("<votes />", "envelope"),
    ],
)
def test_line_is_parsed_without_affecting_adjacent_lines(line, expected):
    assert parse_batch(['<row Id="a" />', line, '<row Id="b" />']) == [
        {"Id": "a"},
        expected,
        {"Id": "b"},
    ]


VALUE_FRAGMENTS = [
    "a",
    " ",
    "=",
    ">",
    "é",
    "'",
    "&lt;",
    "&amp;",
    "&quot;",
    "&#xA;",
    "lt;",
    " Id=",
]
EDGE_CASE_FRAGMENTS = [
    '"',
    "<",
    "&",
    "\t",
    "\x01",
    "&#65;",
    "&#x0;",
    "&apos;",
    "/>",
    "</row>",
    "<!-- c -->",
    "\uffff",
]
attributes = st.tuples(
    st.sampled_from(["Id", "id", "Tags", "_x", "é"]),
    st.lists(st.sampled_from(VALUE_FRAGMENTS)),
)


@st.composite
def nearly_plain_lines(draw):
    line = (
        "<row"
        + "".join(
            f' {name}="{"".join(parts)}"' for name, parts in draw(st.lists(attributes))
        )
        + " />"
    )
    for fragment in draw(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + VALUE_FRAGMENTS), max_size=2)
    ):
        offset = draw(st.integers(0, len(line)))
        line = line[:offset] + fragment + line[offset + draw(st.integers(0, 2)) :]
    return line


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(nearly_plain_lines(), max_size=6))
def test_batch_parsing_matches_line_by_line_parsing(lines):
    actual = [
        result if isinstance(result, dict) else None for result in parse_batch(lines)
    ]
    assert actual == [parsed_alone(line) for line in lines]


def test_long_values_are_not_truncated_and_are_parsed_once(spark):
    lines = create_df(
        spark,
        "dump_lines",
        [(1, "s", "Posts.xml", '<row Body="' + "x&lt;" * 400_000 + '" />')],
    )
    records = xml_lines.records(lines.select("line_text"), ["Body"])
    assert records.first().Body == "x<" * 400_000
    assert get_executed_plan(records).count("MapInArrow") == 1


def test_generic_records_preserve_attributes_regardless_of_count_or_name(
    spark, tmp_path
):
    wide_record = {
        name: f"<{name}>"
        for name in ("Id", "id", "site", *(f"a{number}" for number in range(2_000)))
    }
    attributes_xml = " ".join(f'{name}="&lt;{name}>"' for name in wide_record)
    texts = [
        '<row kind="1" />',
        '<row a.b="2" />',
        '<row lost="&" />',
        f"<row {attributes_xml} />",
    ]
    lines = create_df(
        spark,
        "dump_lines",
        [(line_id, "s", "Other.xml", text) for line_id, text in enumerate(texts)],
    )

    xml_lines.parse_generic_records(lines).write.parquet(str(tmp_path / "records"))

    records = spark.read.parquet(str(tmp_path / "records"))
    assert records.columns == ["line_id", "site", "file_name", "attributes"]
    assert {row.line_id: row.attributes for row in records.collect()} == {
        0: {"kind": "1"},
        1: {"a.b": "2"},
        3: wide_record,
    }


def test_line_numbers_are_consecutive_despite_id_gaps(spark):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        65,
        127,
        2**40,
        2**63 - 2,
        2**63 - 1,
    ]
    lines = create_df(
        spark,
        "dump_lines",
        [(line_id, "s", "f", f"line {i}") for i, line_id in enumerate(ids, start=1)],
    )
    rejected_df = xml_lines.find_rejected_lines(lines).select("line_no", "raw_text")
    assert to_multiset(rejected_df) == to_multiset(
        (i, f"line {i}") for i in range(1, len(ids) + 1)
    )


def test_parse_errors_are_aggregated_by_cause(spark):
    texts = [
        "<a>",
        '<row X="é&no;" />',
        '<row Id="1" />',
        '<row X="&nor;" />',
        '<row X="1" X="2" />',
        "<a></a>",
    ]
    lines = create_df(
        spark,
        "dump_lines",
        [(line_id, "s", "f", text) for line_id, text in enumerate(texts)],
    )
    expected = [
        ("undefined entity", 2, 35, 1),
        ("duplicate attribute", 1, 19, 4),
        ("element is no record", 1, 7, 5),
    ]
    assert to_multiset(
        xml_lines.summarize_parse_errors(lines).drop("site", "file_name")
    ) == to_multiset(expected)


EDGE_CASE_DOCUMENTS = [
    b"",
    b"<votes />",
    b'<row Id="1" />',
    b'<a><row Id="1"/><x/>text<row Id="2"><row Id="3"/></row></a>',
    b'\xef\xbb\xbf<a>\r\n<row\r\n  Id="1\r\n2" E="" />\r\n<!--\r\n<row Id="9" />\r\n-->\r\n</a>',
    b'<a>\r<row Id="1" />\r<row Id="\xff" />\r<row/>\r</a>',
    b'<?xml version="1.0" encoding="ISO-8859-1"?>\n<a>\n<row Id="\xe9" />\n<row Id="1" />\n</a>',
    b'<a>\n<row Id="1\xe2\x80\xa8\xc2\x85" />\n<row Id="2" />',
    '<a><row Id="1"/></a>'.encode("utf-16"),
    b"<a>" + b'<row Id="1" Body="%s"/>' % (b"x" * 500) * 6_000 + b"</a>",
]


def test_document_parsing_matches_tree_parser_with_line_fallback(spark, sample_dir):
    files = read_stored_rows(sample_dir, "dump_files")
    files += [("odd", f"{i}.xml", text) for i, text in enumerate(EDGE_CASE_DOCUMENTS)]
    expected_attributes, expected_checks = [], []
    for site, name, content in files:
        children = parse_xml_document(content)
        line_records = [
            record
            for record in map(parsed_alone, content.splitlines())
            if record is not None
        ]
        if children is None:
            expected_checks.append((site, name, False, None, len(line_records), None))
        else:
            expected_checks.append(
                (
                    site,
                    name,
                    True,
                    len(children),
                    len(line_records),
                    len(children) != len(line_records),
                )
            )
        for number, record in enumerate(
            line_records if children is None else children, start=1
        ):
            expected_attributes += [
                (site, name, number, *item) for item in (record or {"": None}).items()
            ]
    files_df = create_df(spark, "dump_files", files)
    assert to_multiset(
        xml_documents.extract_document_attributes(files_df)
    ) == to_multiset(expected_attributes)
    assert to_multiset(xml_documents.check_documents(files_df)) == to_multiset(
        expected_checks
    )


LINE_CHOICES = [
    *["<a>", "</a>", '<row Id="1" />'] * 4,
    *[
        '<?xml version="1.0"?>',
        "",
        "text",
        "<x/>",
        "<row",
        'Id="2" />',
        '<row Id="&" />',
        "<a><b/></a>",
        '<a n="1">',
    ],
    *[
        "<!--",
        "-->",
        '<row Id="-->" />',
        "<![CDATA[",
        '<row Id="]]>" />',
        "<?note",
        '<row Id="?>" />',
    ],
    *[
        '<a n="1"><row/></a>',
        "<!-- c -->",
        "<a",
        "</a",
        ">",
        "<a/>",
        '<?xml version="1.0"?><row/>',
        "<?a ?><?b",
    ],
    *[
        "<?a?>",
        '<!DOCTYPE a [<!ATTLIST row n CDATA "1">]>',
        '<!DOCTYPE row><row Id="1" />',
    ],
]


@settings(max_examples=4_000, deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from(LINE_CHOICES), max_size=size) for size in (2, 5, 2)],
    st.booleans(),
    st.booleans(),
)
def test_layout_is_conclusive_only_if_reparsing_gives_same_result(
    header, body, footer, with_root, with_id_gaps
):
    lines = [*header, "<a>", *body, "</a>", *footer] if with_root else body
    numbered_lines = [(i * (1 + with_id_gaps), line) for i, line in enumerate(lines)]
    records = {
        line_id: line
        for line_id, line in numbered_lines
        if parsed_alone(line) is not None
    }
    markup_flags = (
        any(token in line for line in records.values() for token in tokens)
        for tokens in (CLOSING_DELIMITERS, PROLOG_MARKUP)
    )
    stats = RecordLineStats(
        len(records),
        min(records, default=None),
        max(records, default=None),
        *markup_flags,
    )

    layout = classify_layout(
        [(line_id, line) for line_id, line in numbered_lines if line_id not in records],
        stats,
    )

    if layout != DOUBTFUL:
        line_records = list(map(parsed_alone, records.values()))
        assert (
            parse_xml_document("\n".join(lines).encode())
            == {PLAIN: line_records, DAMAGED: None}[layout]
        )


def test_plain_and_clearly_malformed_files_need_no_reparsing(spark):
    rows = ['<row Id="1" />'] * 500
    files = {
        ("plain", PLAIN): ['<?xml version="1.0"?>', "<a>", *rows, "", "</a>"],
        ("header comment", PLAIN): [
            '<?xml version="1.0"?>',
            "<!--",
            "Terms & conditions",
            "-->",
            "<a>",
            *rows,
            "</a>",
        ],
        ("root attribute", PLAIN): ['<a version="1">', *rows, "</a>"],
        ("blank lines", PLAIN): ["<a>", *[rows[0], ""] * 500, "</a>"],
        ("cut", DAMAGED): ["<a>", *rows, '<row Id="'],
        ("unclosed", DAMAGED): ["<a>", *rows],
        ("rootless", DAMAGED): rows,
        ("often damaged", DAMAGED): ["<a>", *['<row Id="&" />'] * 500, "</a>"],
        ("code in a value", DAMAGED): ["<a>", '<row Body="<?php" />', *rows, "</a>"],
        ("code in a line", DAMAGED): ["<a>", "<?php echo", *rows, "</a>"],
        ("wrapped and damaged late", DAMAGED): [
            "<a>",
            *["<row", 'Id="1" />'] * 500,
            "<row <",
            "</a>",
        ],
        ("wrapped", DOUBTFUL): ["<a>", *["<row", 'Id="1" />'] * 500, "</a>"],
        ("commented out", DOUBTFUL): ["<a>", "<!--", *rows, "-->", "</a>"],
        ("one record", DOUBTFUL): rows[:1],
    }
    numbered_lines = [
        (line_id, "s", name, text)
        for (name, _), texts in files.items()
        for line_id, text in enumerate(texts)
    ]
    parsed_df = xml_lines.parse_lines(
        with_layout_flags(create_df(spark, "dump_lines", numbered_lines))
    )
    assert to_multiset(detect_file_layouts(parsed_df).drop("site")) == to_multiset(
        files.keys()
    )


def numbered_records(content: bytes) -> list[tuple]:
    recovered = parse_xml_document(content) is None
    return [
        (number, recovered, record)
        for number, record in enumerate(parse_records(content), start=1)
    ]


def test_load_xml_files_handles_edge_case_paths_and_contents(spark, tmp_path):
    names = ["_hidden", ".dotted", "a:b", "a:[b]", "[x]*{y}", "50%+ é", "k=v"]
    files = {
        tmp_path / "in" / f"{i}.xml": content
        for i, content in enumerate(EDGE_CASE_DOCUMENTS)
    }
    files |= {
        tmp_path / name / "in" / name: b'<a>\n<row Id="%d" />\n<row &' % i
        for i, name in enumerate(names)
    }
    files[tmp_path / "other" / "in" / "0.xml"] = (
        b'<a>\n<row site="x" Id="1" id="2" />\n</a>'
    )
    for path, content in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    records = load_xml_files(
        spark, [str(path) for path in files] * 2, str(tmp_path / "table")
    )

    expected = [
        (f"file:{path}", *record)
        for path, content in files.items()
        for record in numbered_records(content)
    ]
    assert sorted(map(tuple, records.collect())) == sorted(expected)
    skipped = {
        (row["path"], row["line_no"])
        for row in read_report_rows(tmp_path / "table", "skipped_lines")
    }
    assert skipped >= {(f"file:{tmp_path}/{name}/in/{name}", 3) for name in names}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_loading_stored_files_matches_reference_parser(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            site,
            name,
            number,
            recovered,
            sorted(record),
            [record[key] for key in sorted(record)],
        )
        for site, files in read_stored_files(data_dir).items()
        for name, content in files.items()
        for number, recovered, record in numbered_records(content)
    ]
    assert sorted(to_tuples(xml_paths_to_table(spark, data_dir))) == sorted(expected)
