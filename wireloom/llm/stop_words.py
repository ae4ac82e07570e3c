"""Stop words, whose frequency distinguishes prose from lists, menus and low-quality text."""

# The most common function words in English, French, German and Spanish.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he her his i in is it not of on or "
    "she that the their they this to was we were which will with you",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas "
    "pour que qui se son sont sur un une vous",
    "de": "als auch auf aus bei das dem den der des die ein eine er es für ich im in ist mit "
    "nicht sich sie sind und von war wie zu",
    "es": "a al como con de del el en es la las lo los más no o para pero por que se su un una y",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
