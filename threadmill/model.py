"""Schemas for the five tables of a site's dump and the feature table built from them.

Ids are only unique within a site, so ``site`` is part of every key. Values are loaded as strings and compared exactly:
``'01'`` does not equal ``'1'``, and the empty string is distinct from null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
POST_KEY = ["post_id", "site"]
USER_KEY = ["user_id", "site"]
QUESTION_KEY = ["question_id", "site"]


@dataclass(frozen=True)
class DumpTable:
    """A dump table's XML source file and its mapping from XML attributes to column names."""

    name: str
    file_name: str
    columns: Mapping[str, str]

    @property
    def stored_name(self) -> str:
        return f"qa_{self.name}"

    @property
    def id_column(self) -> str:
        return self.columns["Id"]

    @property
    def column_names(self) -> list[str]:
        return ["site", *self.columns.values()]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.column_names)


POSTS = DumpTable(
    "posts",
    "Posts.xml",
    {
        "Id": "post_id",
        "PostTypeId": "post_type_id",
        "ParentId": "parent_id",
        "CreationDate": "creation_date",
        "ViewCount": "view_count",
        "OwnerUserId": "owner_user_id",
        "Tags": "tags",
        "Title": "title",
    },
)
USERS = DumpTable(
    "users",
    "Users.xml",
    {
        "Id": "user_id",
        "Reputation": "reputation",
        "CreationDate": "creation_date",
        "LastAccessDate": "last_access_date",
    },
)
VOTES = DumpTable(
    "votes",
    "Votes.xml",
    {
        "Id": "vote_id",
        "PostId": "post_id",
        "VoteTypeId": "vote_type_id",
        "CreationDate": "creation_date",
    },
)
COMMENTS = DumpTable(
    "comments",
    "Comments.xml",
    {
        "Id": "comment_id",
        "PostId": "post_id",
        "UserId": "user_id",
        "CreationDate": "creation_date",
    },
)
BADGES = DumpTable(
    "badges",
    "Badges.xml",
    {"Id": "badge_id", "UserId": "user_id", "Name": "badge_name", "Date": "award_date"},
)
DUMP_TABLES = (POSTS, USERS, VOTES, COMMENTS, BADGES)
DUMP_FILES = [table.file_name for table in DUMP_TABLES]
DUMP_ATTRIBUTES = list(
    dict.fromkeys(attribute for table in DUMP_TABLES for attribute in table.columns)
)

# The attributes loaded from each file, and the subset required by the feature table.
ALL_INPUTS = {table.file_name: list(table.columns) for table in DUMP_TABLES}
FEATURE_INPUTS = {
    "Posts.xml": [
        "Id",
        "PostTypeId",
        "ParentId",
        "CreationDate",
        "ViewCount",
        "OwnerUserId",
        "Tags",
    ],
    "Users.xml": ["Id", "Reputation", "CreationDate", "LastAccessDate"],
    "Votes.xml": ["PostId", "VoteTypeId"],
    "Comments.xml": ["PostId"],
    "Badges.xml": ["Id", "UserId"],
}

# Values of PostTypeId and VoteTypeId in the dump format.
QUESTION, ANSWER = "1", "2"
ACCEPTANCE_VOTE, UPVOTE, DOWNVOTE = "1", "2", "3"

# The columns of the exported feature table, in file order.
FEATURE_TYPES = {
    "PostId": "string",
    "PostTypeId": "string",
    "CreationDate": "string",
    "UserId": "string",
    "Tags": "string",
    "Comments": "bigint",
    "ParentId": "string",
    "Acceptance": "bigint",
    "Upvotes": "bigint",
    "Downvotes": "bigint",
    "UserDate": "string",
    "LastAccess": "string",
    "Reputation": "string",
    "Badges": "bigint",
    "ViewCount": "string",
    "SourceId": "string",
}
FEATURE_COLUMNS = list(FEATURE_TYPES)
FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)


@dataclass(frozen=True)
class Dump:
    """The five tables for any number of sites. ``read`` loads tables lazily, so a job reads only those it uses."""

    read: Callable[[DumpTable], DataFrame]

    @classmethod
    def of(cls, **tables: DataFrame) -> "Dump":
        """Create a dump from existing DataFrames: ``Dump.of(posts=..., votes=...)``."""
        return cls(lambda table: tables[table.name])

    def union(self, other: "Dump") -> "Dump":
        """Return the table-by-table union of two separately loaded dumps."""

        def read(table: DumpTable) -> DataFrame:
            return (
                self.read(table)
                .select(table.column_names)
                .union(other.read(table).select(table.column_names))
            )

        return Dump(read)

    @property
    def posts(self) -> DataFrame:
        return self.read(POSTS)

    @property
    def users(self) -> DataFrame:
        return self.read(USERS)

    @property
    def votes(self) -> DataFrame:
        return self.read(VOTES)

    @property
    def comments(self) -> DataFrame:
        return self.read(COMMENTS)

    @property
    def badges(self) -> DataFrame:
        return self.read(BADGES)
