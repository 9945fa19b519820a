import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from junctura.learning.abbreviations import propose_rules
from junctura.operators.name_reports import find_similar_names
from junctura.operators.names import grammar_keywords, name_dictionary
from junctura.rules import MAX_RULES, Rule, RuleBook
from junctura.standard_rules import standard_rules
from tests.brute_force.names import ReferenceNameParser
from tests.compare import assert_same_rows, collect_rows
from tests.frames import frame, table
from tests.odd_town import make_arrow_table

CASES = {
    "Southeast Lambert Street": ("SE", "Lambert", "St", None),
    "southeast lambert street": ("SE", "lambert", "St", None),
    "Northeast Broadway": ("NE", "Broadway", None, None),
    "Broadway": (None, "Broadway", None, None),
    "North Street": (None, "North", "St", None),
    "Highway 99 East": (None, "Highway 99", None, "E"),
    "Main Street N.W.": (None, "Main", "St", "NW"),
    "East North South Street Westbound": (None, "East North South", "St", "WB"),
    "Southeast Lambert Street Northbound": (None, "SE Lambert", "St", "NB"),
    "Southwest Scholls Ferry Road": ("SW", "Scholls Ferry", "Rd", None),
    "Northwest St. Helens Road": ("NW", "St Helens", "Rd", None),
    "Hill-Top Road": (None, "Hill -Top", "Rd", None),
    "Northeast Martin Luther King, Junior Boulevard": (
        "NE",
        "Martin Luther King Jr",
        "Blvd",
        None,
    ),
    "Southeast César Estrada Chávez Boulevard": ("SE", "Cesar E. Chavez", "Blvd", None),
    "Southwest Pacific Highway": (None, "Pacific", "Hwy", None),
    "Southeast State Highway 212": (None, "Highway 212", None, None),
    "National Forest Development Road 42": (None, "NF Road 42", None, None),
    "Gateway Transit Center": (None, "Gateway", "TC", None),
    "Main Street (Roadway #1)": (None, "Main", "St", None),
    "Tom's Wy": (None, "Tom's", "Way", None),
    "North State": (None, "North", "State", None),
    "Deer Crossing": (None, "Deer Crossing", None, None),
    "Northwestern Avenue": (None, "NWern", "Ave", None),
    "Pine Alley": (None, "Pine", "Aly", None),
    "Unnamed Road": (None, "Unnamed", "Rd", None),
    "South Shore Boulevard": (None, "South Shore", "Blvd", None),
    "South Shore": (None, "South Shore", "Rd", None),
    "South Shore Drive": ("S", "Shore", "Dr", None),
    "Crest": (None, "Crest", None, None),
    "Broadway/Weidler Street": (None, "Broadway", None, None),
    "Shore Road": (None, "Shore", "Rd", None),
    "Cañon Drive": (None, "Cañon", "Dr", None),
    "Main Street North Connection #1": (None, "Main", "St", "N"),
    "N . Main Street": ("N", "Main", "St", None),
    "Parkway": (None, None, None, None),
    "Avenue E": (None, None, None, None),
}
FRAGMENTS = "N n. north W Southwest SW e. St st. Street way Hill state Shore Crest Elm 5 é 𠮷 ² / _ $ - . (".split()
FRAGMENTS += [
    " ",
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\f",
    "\u0301",
    "State Highway",
    ", Junior ",
    "Connection #1",
]


def normalize_with_spark(spark, names, rules):
    return name_dictionary(
        frame(spark, "raw_name string", zip(names)), RuleBook.of(rules)
    )


def normalize_with_reference(names, rules):
    parser = ReferenceNameParser(make_arrow_table("name_rules", rules).to_pylist())
    return [(name, *parser.entry(name)[:7]) for name in names]


@pytest.fixture(scope="module")
def entries(spark):
    return {
        row.raw_name: row
        for row in normalize_with_spark(spark, CASES, standard_rules()).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_parses_name_components(entries, name):
    assert entries[name][1:5] == CASES[name]


def test_display_text_flag_and_status(entries):
    assert entries["Southeast Lambert Street"][5:] == ("SE Lambert St", True, "ok")
    assert entries["Broadway/Weidler Street"][5:] == ("Broadway", True, "truncated")
    assert entries["South Shore"][5:] == ("South Shore Rd", True, "override")
    assert entries["Parkway"][5:] == (None, None, "rejected")
    assert {name for name, row in entries.items() if row.label is False} == {
        "Pine Alley",
        "Unnamed Road",
    }


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(use_true_random=True))
def test_matches_reference_parser_on_random_text(spark, rng):
    names = {"".join(rng.choices(FRAGMENTS, k=rng.randint(1, 8))) for _ in range(1000)}
    assert_same_rows(
        normalize_with_spark(spark, names, standard_rules()),
        normalize_with_reference(names, standard_rules()),
    )


def test_very_long_name_is_not_truncated(spark):
    words = "Elm Hill " * 5000
    ((_, prefix, name, street_type, *_),) = collect_rows(
        normalize_with_spark(spark, [f"North {words}Road"], standard_rules())
    )
    assert (prefix, name, street_type) == ("N", words.strip(), "Rd")


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [
            Rule(1, "rewrite", "${x}\\'", "$1\\"),
            Rule(2, "type", "A|B", "a*"),
            Rule(3, "type", "Road ", ""),
            Rule(4, "direction", "N-E", "NE"),
            Rule(5, "override", "North Elm", "Elm", "", "N", "IB"),
        ],
    ],
    ids=["no rules", "awkward rules"],
)
def test_rule_text_is_treated_as_literal(spark, rules):
    names = [
        "Elm ${x}\\' Road",
        "Elm A|B",
        "Elm A",
        "Elm Road",
        "N-E Elm a*",
        "north elm",
        "Elm",
    ]
    assert_same_rows(
        normalize_with_spark(spark, names, rules),
        normalize_with_reference(names, rules),
    )


def test_keywords_in_order_of_appearance(spark, expected):
    assert_same_rows(
        grammar_keywords(table(spark, "name_rules", standard_rules())),
        expected.grammar_keywords(),
    )


def test_learns_rules_from_spelling_variants(spark):
    spellings = [
        ("aliases", "inner {} crescent", "in {} cres."),
        ("adjoining", "{} steret", "{} street"),
        ("searches", "{} pr loop", "{} park ride loop"),
        ("aliases", "{} st", "{} street"),
        ("adjoining", "{} road", "{} court"),
        ("searches", "{} lame", "{} lane"),
    ]
    rows = [
        (source, a.format(name), b.format(name))
        for source, a, b in spellings
        for name in ("elm", "oak")
    ]
    pairs_df = frame(
        spark,
        "source string, a string, b string",
        [*rows, ("aliases", "ash gardens", "ash gdns")],
    )
    proposed_df = propose_rules(
        pairs_df, RuleBook.of([Rule(1, "type", "Street", "St")]), min_names=2
    )
    assert_same_rows(
        proposed_df.select("rule_set", "str", "replacement", "kind", "is_known"),
        [
            ("direction", "Inner", "IN", "short form", False),
            ("type", "Crescent", "Cres", "short form", False),
            ("type", "Steret", "St", "misspelling", False),
            ("rewrite", "Park Ride", "PR", "initials", False),
            ("type", "Street", "St", "short form", True),
        ],
    )


def test_rejects_oversized_rule_table(spark):
    rules_df = table(
        spark,
        "name_rules",
        [Rule(number, "type", "a", "b") for number in range(MAX_RULES + 1)],
    )
    with pytest.raises(ValueError, match="name rules"):
        RuleBook.from_table(rules_df)


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    names = [
        format(number, "b").replace("0", "a").replace("1", "b")[1:]
        for number in range(2, 256)
    ]
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    scores = [
        (a, b, len(p & q) / len(p | q))
        for a, p in trigrams.items()
        for b, q in trigrams.items()
        if a < b
    ]
    actual_df = find_similar_names(
        frame(spark, "name string", zip([*names, *names, None])), threshold
    )
    assert_same_rows(actual_df, [row for row in scores if row[2] >= threshold])
