"""Gazetteers (word lists) used by the PII labelers. All entries are lowercase."""

# Common English, German, French and Spanish given names that are not also ordinary words.
GIVEN_NAMES = frozenset(
    """alejandro alice ana andreas andrew anna antonio barbara carlos carmen catherine charles christopher claire daniel
    david elizabeth emily emma francisco hannah hans isabel jacques james jane javier jean jennifer jessica john jose
    joseph juan julia karen klaus laura linda lisa luis manuel margaret maria marie mary matthew michael michel monika
    nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang""".split()
)

# Common family names in the same languages.
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis doe dubois durand fernández fischer garcía gonzález johnson jones lefebvre
    lópez martin martínez meyer miller moreau müller rodríguez sánchez schmidt schneider smith taylor wagner weber
    williams wilson""".split()
)

# Titles that precede a name.
HONORIFICS = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)

# Words indicating that the preceding name refers to a place or an organisation.
INSTITUTIONS = frozenset(
    """airport avenue award bridge college company foundation gmbh hospital inc institute ltd museum prize road school
    street university""".split()
)

# Street name suffixes.
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = frozenset(
    "at au be ca ch com de edu es eu fr gov info io it jp mx net nl org uk us".split()
)

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = frozenset(
    "abuse admin contact info no-reply noreply postmaster sales support webmaster".split()
)

# Card number prefixes of the major card networks.
CARD_PREFIXES = tuple("22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 60 62 65".split())

# The most common IBAN country codes.
IBAN_COUNTRIES = frozenset(
    "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
)

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client host ip ipv6 login".split()),
    "card": frozenset(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone reach tel telefon telephone teléfono téléphone".split()
    ),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank compte cuenta iban konto transfer".split()),
    "secret": frozenset("apikey key passwd password secret token".split()),
    "name": frozenset(
        "am author by contact dear from name named regards signed sincerely".split()
    )
    | HONORIFICS,
    "address": frozenset("address at deliver live lives resides ship".split()),
}

# Keywords that typically precede a non-personal identifier.
NON_PII_KEYWORDS = frozenset(
    "build doi ean invoice isbn item model order part patent ref release serial sku ticket tracking version".split()
)

# Possessives suggesting that a value belongs to a person.
POSSESSIVES = frozenset("her his mein meine mon my our their your".split())
