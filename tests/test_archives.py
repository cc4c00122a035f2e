"""Tests for 7z extraction. The archives are synthetic, and some are intentionally corrupt or malicious."""

import hashlib
import lzma
import random
import struct
import uuid
import zlib

import pytest
from py4j.protocol import Py4JJavaError

from tests.by_hand import expected_feature_rows
from tests.samples import SMALL_DUMP, dump_files, small_dump_csv
from tests.support import (
    to_multiset,
    read_exported_rows,
    read_files,
    create_df,
    read_stored_rows,
)
from threadmill.plans import queries
from threadmill.plans.convert import convert_archives, convert_dumps
from threadmill.sources.archives import list_archives, unpack_archives, write_archives
from threadmill.sources.tables import read_table


@pytest.fixture
def pack(spark, tmp_path):
    """Return a function that builds an archive from (name, content) pairs. None content creates a directory."""

    def build_archive(members, compression="LZMA2") -> bytes:
        seven_zip = spark._jvm.org.apache.commons.compress.archivers.sevenz
        path = tmp_path / uuid.uuid4().hex
        archive = seven_zip.SevenZOutputFile(spark._jvm.java.io.File(str(path)))
        archive.setContentCompression(seven_zip.SevenZMethod.valueOf(compression))
        for name, content in members:
            entry = seven_zip.SevenZArchiveEntry()
            entry.setName(name)
            entry.setDirectory(content is None)
            archive.putArchiveEntry(entry)
            if content:
                archive.write(content)
            archive.closeArchiveEntry()
        archive.close()
        return path.read_bytes()

    return build_archive


def flip_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


def test_valid_archives_are_fully_extracted_and_invalid_ones_leave_no_output(
    spark, tmp_path, pack
):
    random_bytes = random.Random(1).randbytes(300_000)
    files = {
        "Posts.xml": random_bytes,
        "empty": b"",
        "sub/dir/é 1%.txt": b"nested",
        "a..b": b"dots",
        "twice": b"second",
    }
    files["n:1.txt"] = b"colon"
    valid_archive = pack(
        [("twice", b"first, and longer"), ("folder", None), *files.items()]
    )
    traversal_archive = pack([("fine", random_bytes), ("../../escaped", b"x")])
    unreadable = {
        "cut": valid_archive[:-20],
        "flipped": flip_byte(valid_archive, 5_000),
        "flipped header": flip_byte(valid_archive, len(valid_archive) - 9),
        "flipped and climbing": flip_byte(traversal_archive, 5_000),
        "page": b"<html>Not found</html>",
        "nothing": b"",
    }
    unsafe = {
        "climbing": traversal_archive,
        "absolute": pack([(f"{tmp_path}/escaped", b"x")]),
        "backslash": pack([("a\\..\\..\\escaped", b"x")]),
        "climbing folder": pack([("../up", None)]),
        "file as folder": pack([("a", b"x"), ("a/b", b"y")]),
    }
    archives = {
        "good [1]": valid_archive,
        "bzip:2": pack(files.items(), "BZIP2"),
        **unreadable,
        **unsafe,
    }
    write_archives(
        create_df(spark, "dump_archives", archives.items()), str(tmp_path / "7z")
    )
    assert read_files(tmp_path / "7z") == {
        f"{site}.7z": content for site, content in archives.items()
    }

    members = [
        (site, name, content)
        for site in ("good [1]", "bzip:2")
        for name, content in files.items()
    ]
    expected = [
        (site, name, "ok", len(data), hashlib.sha256(data).hexdigest())
        for site, name, data in members
    ]
    expected += [(site, "", "unreadable", None, None) for site in unreadable]
    expected += [(site, "", "unsafe", None, None) for site in unsafe]
    for _ in ("first run", "rerun"):
        members_df = unpack_archives(
            list_archives(spark, str(tmp_path / "7z")), str(tmp_path / "xml")
        )
        assert to_multiset(members_df.drop("path")) == to_multiset(expected)
        assert read_files(tmp_path / "xml") == {
            f"{site}/{name}": content for site, name, content in members
        }
        assert sorted(path.name for path in (tmp_path / "xml").iterdir()) == [
            "bzip:2",
            "good [1]",
        ]
    assert not list(tmp_path.rglob("escaped"))


def test_newer_archive_leaves_no_stale_members(spark, tmp_path, pack):
    archive_root = str(tmp_path / "7z")
    xml_root = tmp_path / "xml"
    old_files = dump_files()
    new_files = dump_files(Votes=None)
    for files in (old_files, new_files):
        write_archives(
            create_df(spark, "dump_archives", [("alpha", pack(files.items()))]),
            archive_root,
        )
        unpack_archives(list_archives(spark, archive_root), str(xml_root))

    report_df = convert_dumps(spark, str(xml_root), str(tmp_path / "csv")).files

    assert to_multiset(
        report_df.filter("status = 'missing'").select("site", "file_name")
    ) == to_multiset([("alpha", "Votes.xml")])
    assert read_files(xml_root / "alpha") == new_files
    assert [
        read_files(site_dir) for site_dir in xml_root.glob(".superseded/*/alpha")
    ] == [old_files]


def expected_archive_status(archive: bytes) -> str:
    """Return an archive's expected status, assuming one LZMA2 stream and an uncompressed header as in the sample data."""
    if len(archive) < 32 or not archive.startswith(b"7z\xbc\xaf\x27\x1c"):
        return "unreadable"
    start_header_crc, offset, size, header_crc = struct.unpack("<IQQI", archive[8:32])
    header = archive[32 + offset :][:size]
    if (zlib.crc32(archive[12:32]), len(header), zlib.crc32(header)) != (
        start_header_crc,
        size,
        header_crc,
    ):
        return "unreadable"
    try:
        lzma.decompress(
            archive[32 : 32 + offset],
            lzma.FORMAT_RAW,
            filters=[{"id": lzma.FILTER_LZMA2}],
        )
    except lzma.LZMAError:
        return "unreadable"
    return "unsafe" if "../".encode("utf-16-le") in header else "ok"


def test_sample_archive_statuses_match_reference_implementation(
    spark, large_sample_dir
):
    expected = {
        site: expected_archive_status(archive)
        for site, archive in read_stored_rows(large_sample_dir, "dump_archives")
    }
    assert set(expected.values()) == {"ok", "unsafe", "unreadable"}
    statuses_df = (
        queries.archive_extract(spark, large_sample_dir)
        .select("site", "status")
        .distinct()
    )
    assert to_multiset(statuses_df) == to_multiset(expected.items())


def test_sample_archive_conversion_matches_reference_implementation(
    spark, tmp_path, sample_dir
):
    write_archives(read_table(spark, sample_dir, "dump_archives"), str(tmp_path / "7z"))
    members_df = unpack_archives(
        list_archives(spark, str(tmp_path / "7z")), str(tmp_path / "xml")
    )
    sites = [site for site, _ in read_stored_rows(sample_dir, "dump_archives")]
    assert to_multiset(
        members_df.select("site", "status").distinct().select("site")
    ) == to_multiset(zip(sites))

    manifest_sites = {
        name for _, _, name in read_stored_rows(sample_dir, "site_manifest")
    } & set(sites)
    expected = [
        row
        for site in manifest_sites
        for row in expected_feature_rows(site, read_files(tmp_path / "xml" / site))
    ]
    assert expected and to_multiset(
        queries.archives_to_csv(spark, sample_dir)
    ) == to_multiset(expected)


def test_converts_manifest_archives_to_csv_and_reports_failures(spark, tmp_path, pack):
    posts_xml = SMALL_DUMP["Posts.xml"]
    archives = {
        "plain": pack(dump_files().items()),
        "wrapped": pack(
            dump_files(Posts=posts_xml.replace(" PostTypeId", "\n PostTypeId")).items()
        ),
        "damaged": pack(
            dump_files(
                Posts=posts_xml.replace("<posts>", '<posts>\n<row Id="&" />')
            ).items()
        ),
        "unlisted": pack(dump_files().items()),
        "incomplete": pack(
            [*dump_files(Votes=None).items(), ("old/Votes.xml", b"<votes />")]
        ),
        "hollow": pack([("folder", None)]),
        "unsafe": pack([*dump_files().items(), ("../x", b"")]),
        "unreadable": b"7z",
    }
    write_archives(
        create_df(spark, "dump_archives", archives.items()), str(tmp_path / "7z")
    )
    manifest_sites = [
        *(site for site in archives if site != "unlisted"),
        "absent",
        "plain",
        None,
        "",
    ]
    manifest_df = create_df(
        spark,
        "site_manifest",
        [(i, None, name) for i, name in enumerate(manifest_sites)],
    )

    reports = convert_archives(
        manifest_df, *(str(tmp_path / subdir) for subdir in ("7z", "xml", "csv"))
    )

    converted_sites = ["plain", "wrapped", "damaged"]
    assert read_exported_rows(tmp_path / "csv") == {
        site: sorted(small_dump_csv(site)) for site in converted_sites
    }
    failure_statuses = {
        name: name for name in ("incomplete", "unsafe", "unreadable", "absent")
    } | {"hollow": "incomplete"}
    assert dict(reports.sites.collect()) == failure_statuses | dict.fromkeys(
        converted_sites, "converted"
    )
    assert to_multiset(reports.skipped_lines) == to_multiset(
        [("damaged", "Posts.xml", 3, '<row Id="&" />')]
    )
    assert not (tmp_path / "xml" / "unlisted").exists()


def test_converts_archives_on_viewfs_mount(spark, tmp_path, pack):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./lake", tmp_path.as_uri()
    )
    root_uris = [f"viewfs://tests/lake/{name}" for name in ("7z", "xml", "csv")]
    manifest_df = create_df(spark, "site_manifest", [(1, None, "alpha")])
    for posts_xml in ("<posts />", SMALL_DUMP["Posts.xml"].replace("\n", "")):
        write_archives(
            create_df(
                spark,
                "dump_archives",
                [("alpha", pack(dump_files(Posts=posts_xml).items()))],
            ),
            root_uris[0],
        )
        convert_archives(manifest_df, *root_uris)
    assert read_exported_rows(tmp_path / "csv") == {
        "alpha": sorted(small_dump_csv("alpha"))
    }


def test_rejects_path_traversal_in_site_name(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="below the output folder"):
        write_archives(
            create_df(spark, "dump_archives", [("../up", b"")]), str(tmp_path / "7z")
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "7z"]
