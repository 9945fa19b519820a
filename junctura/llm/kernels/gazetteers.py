"""Gazetteers used by the PII labeling functions. All entries are lowercase."""

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma hans isabel
    jacques james jane javier jean jennifer john jose joseph juan julia karen klaus laura linda lucia manuel maria marie
    mary michael michel nathalie nicolas patricia paul peter petra pierre richard robert sabine sarah sophie stefan
    susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis doe dubois durand fernandez fischer garcia gonzalez hoffmann jackson johnson
    jones laurent lee lopez martin martinez meyer miller moore moreau müller perez petit rodriguez sanchez schmidt
    schneider smith taylor thompson wagner weber white williams wilson""".split()
)
# Common surname suffixes in Germanic, Slavic, Romance and Caucasian languages and in Greek and Turkish.
SURNAME_ENDINGS = tuple(
    "berg enko escu eva ez ini mann oglu ov ova poulos sen shvili ska ski son vich yan".split()
)
NAME_PARTICLES = ("al", "bin", "da", "de", "del", "der", "di", "la", "van", "von")
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane ln place rd road st street terrace way".split()
)
TOP_LEVEL_DOMAINS = frozenset("ca com de edu es eu fr gov io net org uk".split())
LAST_WORDS_BY_KIND = {
    "name": SURNAMES,
    "address": STREET_TYPES,
    "email": TOP_LEVEL_DOMAINS,
}

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
# Prefixes of private, loopback, link-local and other non-routable IP addresses.
LOCAL_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")
NON_PERSON_WORDS = frozenset(
    """act admin agency airlines airport avenue bank bay beach bridge center centre church city club college company
    corp council county court east foundation gmbh group hospital hotel inc info institute island lake library license
    llc ltd mount museum national new news noreply north office postmaster press republic river road sales school
    server services society south square states street support systems team united university valley webmaster
    west""".split()
)
# Words that are capitalised only as sentence starters or day names, and abstract noun suffixes.
ARTICLES = frozenset(
    "a an das dem den der die ein eine el la le les los the un una une".split()
)
FUNCTION_WORDS = ARTICLES | frozenset(
    """after all also and are as at before but by for friday from has have if in is it monday my not of on or our
    please saturday since sunday that their then these this thursday to today tomorrow tuesday und was we wednesday
    were when while with yesterday you your""".split()
)
NOUN_ENDINGS = tuple("ance ence ics ism ity logy ment ness sion tion ware".split())
# Words that typically precede objects and places rather than person names.
DETERMINERS = frozenset("a across an at in into its near our the these this".split())
# Verbs that typically follow a person's name.
PERSON_VERBS = frozenset(
    """aged asked born called dijo dit escribió lives phoned replied sagte said says schrieb signed told works wrote
    écrit""".split()
)
# Titles and greetings, after which even a single word may be a name.
NAME_PREFIXES = frozenset(
    "dear dr frau hello herr hi madame miss mme monsieur mr mrs ms prof señor señora sir".split()
)

# Context keywords that indicate each PII type, and negative keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail mailto reach write".split()),
    "ip": frozenset("address client host ip login visitor".split()),
    "card": frozenset(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "iban": frozenset("account bank compte cuenta iban konto transfer".split()),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "birth_date": frozenset(
        "birth birthday born dob geboren nacida nacido née".split()
    ),
    "address": frozenset(
        "address adresse deliver home live lives resides ship".split()
    ),
    "name": NAME_PREFIXES
    | frozenset(
        """applicant ask attn author cc client colleague contact customer employee friend meet met name named patient
        regards signed sincerely student thanks""".split()
    ),
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build doi invoice isbn order part release section serial sku tracking version".split()
)
