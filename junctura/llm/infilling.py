"""The fill-in-the-middle (FIM) transformation, which moves a middle segment of each text to the end, and its inverse.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

from pyspark.sql import DataFrame

from junctura.functions.sql import with_columns_evaluated_once, literal
from junctura.llm.corpus import select_texts
from junctura.llm.kernels.infilling import FIM_SEGMENTS, cut_in_three

# Segment order for each output format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. None may contain or overlap another, or parsing is ambiguous."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_overlap = any(
            b.startswith(a[offset:])
            for a, b in product(tokens, tokens)
            for offset in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(tokens, 2)):
            raise ValueError(f"the sentinels {tokens} can be mistaken for each other")

    def sql(self, part: str) -> str:
        return literal(getattr(self, part))


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    by_bytes: bool = False,
) -> DataFrame:
    """Apply FIM and return ``doc_id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` percent of the documents are split into three segments, and ``spm_percent`` percent of those use
    the suffix-first (SPM) format. All randomness derives from the SHA-256 of ``<seed>:<doc_id>``, so results do not
    depend on partitioning or retries. Split points are sampled uniformly over code points or, with ``by_bytes``, over
    bytes and then rounded down to a character boundary. Equal split points give an empty middle. No text is shuffled.

    Unsampled documents, null or empty texts and texts containing a sentinel use the 'plain' format: the output is the
    original text and the segment lengths are NULL. Invalid UTF-8 bytes are first replaced with U+FFFD. See
    ``junctura.llm`` for other edge cases.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("the shares must be from 0 to 100 percent")
    draws = [f"bigint(conv(substr(digest, {1 + 8 * i}, 8), 16, 10))" for i in range(4)]
    is_ineligible = " OR ".join(
        [
            "text = ''",
            *(f"contains(text, {sentinels.sql(segment)})" for segment in FIM_SEGMENTS),
        ]
    )
    format_expr = f"""CASE WHEN {is_ineligible} OR {draws[2]} % 100 >= {percent} THEN 'plain'
        WHEN {draws[3]} % 100 < {spm_percent} THEN 'spm' ELSE 'psm' END"""
    with_draws = with_columns_evaluated_once(
        select_texts(docs), digest=f"sha2(concat({literal(f'{seed}:')}, doc_id), 256)"
    ).selectExpr(
        "doc_id",
        "make_valid_utf8(text) AS text",
        f"{draws[0]} AS draw_1",
        f"{draws[1]} AS draw_2",
        f"{format_expr} AS form",
    )
    base_schema = "doc_id bigint, form string, n_chars bigint, prefix_chars bigint, middle_chars bigint"
    segments = with_draws.mapInArrow(
        partial(cut_in_three, by_bytes),
        ", ".join([base_schema, *(f"{segment} string" for segment in FIM_SEGMENTS)]),
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN concat({', '.join(f'{sentinels.sql(segment)}, {segment}' for segment in order)})"
        for name, order in FIM_FORMATS.items()
    )
    return segments.selectExpr(
        "doc_id",
        "n_chars",
        "form",
        *(
            f"IF(form = 'plain', NULL, {column}) AS {column}"
            for column in ("prefix_chars", "middle_chars")
        ),
        f"CASE form {when_clauses} ELSE concat({', '.join(FIM_SEGMENTS)}) END AS output",
    )


def restore_original_text(
    transformed: DataFrame, sentinels: Sentinels = DEFAULT_SENTINELS
) -> DataFrame:
    """Reconstruct the original ``text`` from ``output`` and ``form`` alone. Unknown formats yield NULL."""

    def build_restore_expr(order: tuple[str, ...]) -> str:
        segment_exprs = {
            segment: f"substring_index(output, {sentinels.sql(segment)}, -1)"
            for segment in order
        }
        for segment, next_segment in zip(order, order[1:]):
            segment_exprs[segment] = (
                f"substring_index({segment_exprs[segment]}, {sentinels.sql(next_segment)}, 1)"
            )
        return (
            f"concat({', '.join(segment_exprs[segment] for segment in FIM_SEGMENTS)})"
        )

    when_clauses = " ".join(
        f"WHEN '{name}' THEN {build_restore_expr(order)}"
        for name, order in FIM_FORMATS.items()
    )
    return transformed.drop("text").selectExpr(
        "*", f"CASE form {when_clauses} WHEN 'plain' THEN output END AS text"
    )
