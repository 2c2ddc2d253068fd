"""Scores the quality of documents as the mean goodness of their lines, weighted by length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from flowmart.llm.line_labels import LineModel, lines_of


def quality(text: Column, model: LineModel) -> Column:
    """A score from 0 to 1 for each whole text, higher if good; null counts as empty.

    Each line's probability to be good weighs as much as the line has words; lines
    without words count only in texts that have no words at all.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for lines in lines_of(texts):
            weight = lines.words + 1e-9
            good = np.add.reduceat(model.marginals(lines) * weight, lines.first[:-1])
            found.append(good / np.add.reduceat(weight, lines.first[:-1]))
        return pa.array(np.clip(np.concatenate(found), 0, 1))

    return scores(text)
