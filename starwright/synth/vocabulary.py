"""Word lists for synthetic data generation. Personal names are fictional and built from syllables."""

from itertools import product


def _combine_name_parts(prefixes: str, suffixes: str) -> list[str]:
    return [
        prefix + suffix
        for prefix, suffix in product(prefixes.split(), suffixes.split())
    ]


FIRST_NAMES = _combine_name_parts(
    "Al Bren Cor Dar El Fin Gal Hal Is Jor Kel Lor Mar Nor Or Ros Sel Tam",
    "a en ia is o ric wyn",
)
LAST_NAMES = _combine_name_parts(
    "Ash Birch Cald Dun Ever Fair Green King Lang Mill Oak Red West",
    "brook by ford ley ton well",
)

# Domains reserved for documentation, so generated addresses never reach a real recipient.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")
COUNTRIES = (
    "AU",
    "BR",
    "CA",
    "DE",
    "ES",
    "FR",
    "GB",
    "ID",
    "IE",
    "IN",
    "IT",
    "JP",
    "NL",
    "NZ",
    "SG",
    "US",
    "ZA",
)

# The shop's product categories.
CATEGORIES = (
    "Electronics",
    "Furniture",
    "Kitchen",
    "Stationery",
    "Clothing",
    "Sports",
    "Toys",
    "Misc",
)

PRODUCT_STYLES = (
    "Classic",
    "Compact",
    "Deluxe",
    "Everyday",
    "Folding",
    "Modular",
    "Portable",
    "Rugged",
    "Slim",
)
PRODUCT_MATERIALS = (
    "Bamboo",
    "Canvas",
    "Ceramic",
    "Cotton",
    "Glass",
    "Leather",
    "Oak",
    "Steel",
    "Wool",
)
PRODUCT_ITEMS = (
    "Backpack",
    "Chair",
    "Desk",
    "Jacket",
    "Kettle",
    "Lamp",
    "Notebook",
    "Puzzle",
    "Racket",
    "Speaker",
)
