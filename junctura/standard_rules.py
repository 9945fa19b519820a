"""Standard name normalization rules for the default service area, for users without their own rule table.

Existing search indexes were built with exactly these values, misspellings included, so they are not corrected.
"""

from __future__ import annotations

from junctura.rules import RULE_SETS, Rule

# Street types: (spelling, abbreviation).
STREET_TYPES = (
    ("TC", "TC"),
    ("PR", "PR"),
    ("Campground", "CG"),
    ("Alley", "Aly"),
    ("Ally", "Aly"),
    ("Annex", "Anx"),
    ("Avenue", "Ave"),
    ("Av", "Ave"),
    ("Boul", "Blvd"),
    ("Boulevard", "Blvd"),
    ("Brdge", "Bridge"),
    ("Brg", "Bridge"),
    ("Bluffs", "Blfs"),
    ("Brook", "Brk"),
    ("Camp", "Cp"),
    ("Causeway", "Cswy"),
    ("Circle", "Cir"),
    ("Circl", "Cir"),
    ("Circles", "Cirs"),
    ("Corner", "Cor"),
    ("Corners", "Cors"),
    ("Club", "Club"),
    ("Common", "Cmn"),
    ("Commons", "Cmns"),
    ("Cove", "Cv"),
    ("Coves", "Cvs"),
    ("Creek", "Crk"),
    ("Course", "Crse"),
    ("Crest", "Crst"),
    ("Crescent", "Cres"),
    ("Center", "Ctr"),
    ("Centers", "Ctrs"),
    ("Court", "Ct"),
    ("Courts", "Cts"),
    ("Croussing", "Xing"),
    ("Curve", "Curv"),
    ("Dam", "Dm"),
    ("Drive", "Dr"),
    ("Drives", "Drs"),
    ("Estate", "Est"),
    ("Expressway", "Expy"),
    ("Ferry", "Fry"),
    ("Frontage", "Frtg"),
    ("Freeway", "Fwy"),
    ("Fort", "Ft"),
    ("Frest", "Frst"),
    ("Fork", "Frk"),
    ("Height", "Ht"),
    ("Heights", "Hts"),
    ("Highway", "Hwy"),
    ("State Highway", "Hwy"),
    ("Hiway", "Hwy"),
    ("Highwy", "Hwy"),
    ("Hill", "Hl"),
    ("Junnction", "Jct"),
    ("Lane", "Ln"),
    ("Landing", "Lndg"),
    ("Loop", "Loop"),
    ("Loops", "Loop"),
    ("Lp", "Loop"),
    ("Motorway", "Mtwy"),
    ("Path", "Path"),
    ("Paths", "Path"),
    ("Pass", "Pass"),
    ("Parkway", "Pkwy"),
    ("Place", "Pl"),
    ("Plain", "Pln"),
    ("Plains", "Plns"),
    ("Point", "Pt"),
    ("Points", "Pts"),
    ("Port", "Prt"),
    ("Prairie", "Pr"),
    ("Ramp", "Ramp"),
    ("onRamp", "Ramp"),
    ("Rp", "Rp"),
    ("Ridge", "Rdg"),
    ("Ranch", "Rnch"),
    ("River", "Riv"),
    ("Road", "Rd"),
    ("Rue", "Rue"),
    ("Run", "Run"),
    ("Shoal", "Shl"),
    ("Skyway", "Skwy"),
    ("Spur", "Spur"),
    ("Spurs", "Spur"),
    ("Square", "Sq"),
    ("Sqr", "Sq"),
    ("Station", "Sta"),
    ("Street", "St"),
    ("Throughway", "Trwy"),
    ("Track", "Trak"),
    ("Tracks", "Trak"),
    ("Ter", "Ter"),
    ("Terr", "Ter"),
    ("Terrace", "Ter"),
    ("Tr", "Tr"),
    ("Tl", "Trail"),
    ("Trl", "Trail"),
    ("Tunnel", "Tunl"),
    ("Tunel", "Tunl"),
    ("Tunnl", "Tunl"),
    ("Turnpike", "Tpke"),
    ("Trnpk", "Tpke"),
    ("Underpass", "Upas"),
    ("Union", "Un"),
    ("Valley", "Vly"),
    ("View", "Vw"),
    ("Village", "Vlg"),
    ("Vista", "Vis"),
    ("Walks", "Walk"),
    ("Wall", "Wall"),
    ("Wy", "Way"),
    ("Wys", "Ways"),
    ("Well", "Wl"),
    ("Wells", "Wls"),
)

# Directions: (spelling, abbreviation).
DIRECTIONS = (
    ("Northbound", "NB"),
    ("Southbound", "SB"),
    ("Eastbound", "EB"),
    ("Westbound", "WB"),
    ("North", "N"),
    ("South", "S"),
    ("East", "E"),
    ("West", "W"),
    ("Northwest", "NW"),
    ("Northeast", "NE"),
    ("Southwest", "SW"),
    ("Southeast", "SE"),
)

# Rewrites, applied in order: (phrase, replacement).
REWRITES = (
    ("César", "Cesar"),
    ("Estrada", "E."),
    ("Chávez", "Chavez"),
    (", Junior ", " Jr "),
    ("Bureau of Indian Affairs", "BIA"),
    ("National Forest Development", "NF"),
    ("National Forest", "NF"),
    ("Southwest Pacific Highway", "Pacific Highway"),
    ("Northwest State Highway", "Highway"),
    ("Northeast State Highway", "Highway"),
    ("Southwest State Highway", "Highway"),
    ("Southeast State Highway", "Highway"),
    ("State Highway", "Highway"),
    ("Northwest Highway", "Highway"),
    ("Northeast Highway", "Highway"),
    ("Southwest Highway", "Highway"),
    ("Southeast Highway", "Highway"),
    ("Southwest Old Highway", "Highway"),
    ("Portland Community College", "PCC"),
    ("Transit Center", "TC"),
    ("Park & Ride", "PR"),
    ("(Roadway #1)", " "),
    ("(Roadway #2)", " "),
    ("Connection #1", " "),
    ("Connection #2", " "),
    ("Connection #3", " "),
    ("Connection #4", " "),
    ("Northwest", "NW"),
    ("Northeast", "NE"),
    ("Southwest", "SW"),
    ("Southeast", "SE"),
)

# Overrides for names that would otherwise be parsed incorrectly: (full text, name part, street type).
OVERRIDES = (
    ("South Shore Road", "South Shore", "Rd"),
    ("South Shore Boulevard", "South Shore", "Blvd"),
    ("South Shore Blvd", "South Shore", "Blvd"),
    ("Crest", "Crest"),
)


def standard_rules() -> list[Rule]:
    """Return the standard rules as rule table rows, for ``RuleBook.of`` or ``createDataFrame``."""
    rule_groups = zip(RULE_SETS, (STREET_TYPES, DIRECTIONS, REWRITES, OVERRIDES))
    rows = [
        (rule_set, *values) for rule_set, entries in rule_groups for values in entries
    ]
    return [Rule(rule_no, *row) for rule_no, row in enumerate(rows, start=1)]
