"""Normalize chat records in various JSON layouts to a list of turns, using only built-in Spark functions.

The nested field paths of a record are hashed into a fingerprint, which selects a declared ``ChatLayout``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    nvl,
    nvl2,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillflow.llm.columns import let, with_struct_fields

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Objects and arrays are traversed to this depth, or deeper if a layout requires it.
_MIN_DEPTH = 4


@dataclass(frozen=True)
class FixedRoleSpec:
    """Extracts one turn with a fixed ``role`` if any of ``paths`` is present, joining their texts with blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column, record_paths: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.paths),
        )
        return when(
            arrays_overlap(record_paths, lit(list(self.paths))),
            array(_turn(lit(self.role), text)),
        )


@dataclass(frozen=True)
class MessagesSpec:
    """Extracts one turn per element of the array at ``within``, or one from the record itself if that is None.

    The role is read from the path ``role`` and mapped through ``aliases``. The text is the first non-null value
    at the paths in ``texts``.
    """

    within: str | None
    role: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.within}[].{path}" if self.within else path
            for path in (self.role, *self.texts)
        )

    def turns(self, record: Column, record_paths: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            alias_cases = (
                when(role == alias, canonical_role)
                for alias, canonical_role in self.aliases.items()
            )
            return _turn(
                coalesce(*alias_cases, role),
                coalesce(*(_extract_text(message, path) for path in self.texts)),
            )

        messages = (
            try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else array(record)
        )
        return when(
            arrays_overlap(record_paths, lit(list(self.paths))),
            transform(messages, parse_message),
        )


@dataclass(frozen=True)
class ChatLayout:
    """A record format's ordered turn specs. In a path, ``a.b`` is a nested field, ``a[].b`` a field of each element."""

    name: str
    parts: tuple[FixedRoleSpec | MessagesSpec, ...]

    @property
    def paths(self) -> list[str]:
        return sorted({path for part in self.parts for path in part.paths})


_SYSTEM_TURN = FixedRoleSpec("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, MessagesSpec("messages", "role", ("content[].text", "content"))),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessagesSpec("conversations", "from", ("value",), _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "parts",
        (
            _SYSTEM_TURN,
            MessagesSpec("contents", "role", ("parts[].text",), _ROLE_ALIASES),
        ),
    ),
    ChatLayout("single_message", (MessagesSpec(None, "role", ("text", "content")),)),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            FixedRoleSpec("user", ("prompt",)),
            FixedRoleSpec("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleSpec("user", ("instruction", "input", "context")),
            FixedRoleSpec("assistant", ("output", "response")),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            FixedRoleSpec("user", ("context", "question")),
            FixedRoleSpec("assistant", ("answer",)),
        ),
    ),
)


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add its ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The fingerprint covers only the record's paths that some layout declares, so metadata does not change it. A
    record matches the first layout that has all of those paths. If none matches, ``layout`` and ``turns`` are null
    and the fingerprint covers every path, so that grouping by it shows which layouts are missing. Nulls, malformed
    JSON and JSON over Spark's variant limit have no paths. A null or missing role or text becomes an empty string.
    All rows and columns are preserved, except that existing columns with the three output names are replaced.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = max(
        _MIN_DEPTH, *(1 + path.count(".") + path.count("[]") for path in known_paths)
    )
    layout_by_paths = {
        "\n".join(paths): layout.name
        for layout in reversed(layouts)
        for count in range(len(layout.paths))
        for paths in combinations(layout.paths, count + 1)
    }
    layout_by_fingerprint = map_from_arrays(
        array(*(xxhash64(lit(paths)) for paths in layout_by_paths)),
        lit(list(layout_by_paths.values())),
    )

    def hash_paths(paths: Column) -> Column:
        return xxhash64(array_join(sort_array(paths), "\n"))

    def build_result(record: Column, paths: Column, fingerprint: Column) -> Column:
        def extract_turns(layout: ChatLayout) -> Column:
            return concat(
                *(
                    nvl(part.turns(record, paths), array().cast(TURNS_SCHEMA))
                    for part in layout.parts
                )
            )

        layout_name = try_element_at(layout_by_fingerprint, fingerprint)
        return struct(
            nvl2(layout_name, fingerprint, hash_paths(paths)).alias("fingerprint"),
            layout_name.alias("layout"),
            coalesce(
                *(
                    when(layout_name == layout.name, extract_turns(layout))
                    for layout in layouts
                )
            ).alias("turns"),
        )

    def normalize_record(record: Column, paths: Column) -> Column:
        return let(
            hash_paths(array_intersect(paths, lit(known_paths))),
            lambda fingerprint: build_result(record, paths, fingerprint),
        )

    parsed = try_parse_json(col(column).cast("string"))
    normalized = let(
        parsed,
        lambda record: let(
            extract_field_paths(record, depth),
            lambda paths: normalize_record(record, paths),
        ),
    )
    return with_struct_fields(records, normalized)


def conversations(
    records: DataFrame, key_col: str = "conv_id", order_col: str = "turn"
) -> DataFrame:
    """Group records by ``key_col``, concatenate their ``turns`` sorted by ``order_col``, and count ``unread_records``.

    Nulls sort last, ties are broken by role and text, and records are not deduplicated. Null keys form one group.
    Each conversation becomes a single training text, so it must fit in a single row.
    """
    sortable = struct(
        col(order_col).isNull().alias("last"), col(order_col).alias("order"), "turns"
    )
    sorted_records = sort_array(collect_list(when(col("turns").isNotNull(), sortable)))
    return records.groupBy(key_col).agg(
        flatten(sorted_records["turns"]).alias("turns"),
        count_if(col("turns").isNull()).alias("unread_records"),
    )


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return the distinct leaf paths of a variant, traversing objects and arrays breadth-first to ``depth``."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: make_node(concat_ws("", path, lit("[]")), element),
            ),
            array(parent),
        )

    root = array(make_node(lit(None).cast("string"), record))
    levels = sequence(lit(1), lit(depth))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, expand_node))
    )
    return array_compact(array_distinct(leaves["path"]))


def _extract_text(value: Column, path: str) -> Column:
    """Return the text at ``path``, or null. Texts from array elements are joined with newlines."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{path}", "string")
    elements = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(
        transform(elements, lambda element: _extract_text(element, element_path)), "\n"
    )


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
