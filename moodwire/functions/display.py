"""Display formatting for scored messages in the feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, concat, floor, lit, replace, url_encode, when

# Spark's url_encode uses form encoding; these replacements convert it to URI component encoding.
_FORM_TO_URI = {"+": "%20", "%21": "!", "%27": "'", "%28": "(", "%29": ")", "%7E": "~"}


def emotion_icon(emotion: Column) -> Column:
    """Return the icon path for an emotion. Labels are not validated, so they are URL-encoded."""
    encoded = url_encode(emotion)
    for form, uri in _FORM_TO_URI.items():
        encoded = replace(encoded, lit(form), lit(uri))
    return concat(lit("/static/images/"), encoded, lit(".png"))


def sentiment_color(sentiment: Column) -> Column:
    """Map a sentiment score to a CSS colour, from red at -1 through yellow at 0 to green at 1."""
    intensity = 255 * (1 - F.abs(sentiment))
    rounded = (
        when(intensity - floor(intensity) < 0.5, floor(intensity))
        .otherwise(ceil(intensity))
        .cast("string")
    )
    return when(sentiment < 0, concat(lit("rgb(255,"), rounded, lit(",0)"))).otherwise(
        concat(lit("rgb("), rounded, lit(",255,0)"))
    )
