"""Independent DuckDB statements of the results of the image array jobs, over the view ``images``."""

from quarry.functions.images import CHANNEL_MEAN, CHANNEL_STD

_COMPLETE = "len(pixels) = height * width * channels AND height > 0 AND width > 0 AND channels > 0"

GARMENT_MATRICES = f"""
SELECT row_id, split, label,
       list_transform(range(height), lambda r: list_transform(range(width), lambda c: pixels[r * width + c + 1]::FLOAT)) AS image
FROM images WHERE dataset = 'garments' AND {_COMPLETE}
"""

_MEAN = "[" + ", ".join(str(m) for m in CHANNEL_MEAN) + "]"
_STD = "[" + ", ".join(str(s) for s in CHANNEL_STD) + "]"

GLYPH_CHANNEL_FIRST = f"""
SELECT row_id, split, label,
       list_transform(range(channels * height * width), lambda i:
         ((pixels[((((i % (height * width)) // width) * width + (i % width)) * channels + (i // (height * width))) + 1] / 255.0
           - {_MEAN}[(i // (height * width)) + 1]) / {_STD}[(i // (height * width)) + 1])::FLOAT) AS values
FROM images WHERE dataset = 'glyphs' AND {_COMPLETE}
"""
