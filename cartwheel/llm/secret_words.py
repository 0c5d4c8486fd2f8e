"""Word lists used to compute the secret scanner's features."""

from __future__ import annotations

# Suffixes of identifiers that typically hold credentials.
SECRET_NAMES = tuple(
    "key token secret password passwd passphrase pwd credential credentials auth bearer".split()
)

# Suffixes of identifiers whose values look random but are not sensitive.
HARMLESS_NAMES = tuple(
    "id commit revision hash sha1 sha256 md5 checksum digest etag integrity version base64".split()
)

# Prefixes of JSON Web Tokens and of tokens issued by well-known services.
ISSUER_PREFIXES = tuple(
    """AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ rk_live_ sk- npm_ pypi-
    hf_ eyJ""".split()
)

# Path substrings that suggest dummy values and real configuration, respectively.
SAMPLE_PATHS = tuple("test example sample fixture mock docs readme tutorial".split())
SETTINGS_PATHS = tuple(
    ".env config settings credentials secrets deploy .pem id_rsa".split()
)

# Common English words, plus words often used in identifiers and placeholders.
DICTIONARY = tuple(
    """access account add admin all and api app application auth base build cache change check class
    client code config connection content context count create current data database default delete
    demo description development document dummy element empty enter env environment error event
    example factory fake false field file first for format from function get goes group handler
    have header here home host image index information input insert instance interface item key
    last length library line list load local login main manager message method model module name
    new none not null number object option output page pass password path placeholder process
    production project property provider public put read redacted replace request required resource
    response result sample secret server service session set settings source state status storage
    string system table test text that the this time token true type update user value variable
    version view with word write your""".split()
)
