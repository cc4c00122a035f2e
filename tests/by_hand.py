"""Naive reference implementation of the single-site conversion, used as a test oracle."""

from xml.etree import ElementTree

from threadmill.model import DUMP_FILES


def parsed_alone(line: str | bytes) -> dict | None:
    try:
        element = ElementTree.fromstring(
            line if isinstance(line, str) else line.decode()
        )
    except (ElementTree.ParseError, UnicodeDecodeError):
        return None
    return element.attrib if element.tag == "row" or element.attrib else None


def parse_xml_document(content: bytes) -> list[dict] | None:
    try:
        return [
            child.attrib
            for child in ElementTree.fromstring(content.decode("utf-8-sig"))
        ]
    except (ElementTree.ParseError, UnicodeDecodeError):
        return None


def parse_records(content: bytes) -> list[dict]:
    document_records = parse_xml_document(content)
    line_records = [
        record
        for record in map(parsed_alone, content.splitlines())
        if record is not None
    ]
    return line_records if document_records is None else document_records


def filter_by_attribute(
    records: list[dict], attribute: str, value: str | None
) -> list[dict]:
    return [
        record
        for record in records
        if value is not None and record.get(attribute) == value
    ]


def expected_feature_rows(site: str, files: dict[str, bytes]) -> list[tuple]:
    """Return the rows expected when reading back the site's CSV, or no rows if a dump file is missing."""
    if not files.keys() >= set(DUMP_FILES):
        return []
    posts, users, votes, comments, badges = (
        parse_records(files[name]) for name in DUMP_FILES
    )
    rows = []
    for post in posts:
        post_votes, owner_badges = filter_by_attribute(
            votes, "PostId", post.get("Id")
        ), filter_by_attribute(badges, "UserId", post.get("OwnerUserId"))
        for user in filter_by_attribute(users, "Id", post.get("OwnerUserId")) or [{}]:
            row = (
                *map(
                    post.get,
                    ("Id", "PostTypeId", "CreationDate", "OwnerUserId", "Tags"),
                ),
                len(filter_by_attribute(comments, "PostId", post.get("Id"))) or None,
                post.get("ParentId"),
                *(
                    (
                        len(filter_by_attribute(post_votes, "VoteTypeId", vote_type))
                        if post_votes
                        else None
                    )
                    for vote_type in "123"
                ),
                *map(user.get, ("CreationDate", "LastAccessDate", "Reputation")),
                sum("Id" in badge for badge in owner_badges) if owner_badges else None,
                post.get("ViewCount"),
                site,
            )
            rows.append(tuple(None if value == "" else value for value in row))
    return rows
