"""Toxicity scoring that is robust to leetspeak, spaced-out words and repeated letters.

Each text is first deobfuscated using a character model of the whole corpus (``deobfuscation``).
The result is then scored by a classifier trained on deobfuscated examples.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from reelbook.llm.character_model import fit_character_costs
from reelbook.llm.deobfuscation import Deobfuscator
from reelbook.llm.rows import binary_labels
from reelbook.llm.term_classifier import TermClassifier
from reelbook.llm.workers import make_text_udf
from reelbook.storage.scratch import save

_TEXT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator paired with a classifier that scores its output."""

    deobfuscator: Deobfuscator
    classifier: TermClassifier

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 1000,
    ) -> "ToxicityModel":
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

        The character model is fitted on all texts, without labels. The classifier is fitted on the
        documents of at most ``max_examples`` labels, sampled by a hash of the id, and keeps at most
        ``max_terms`` terms. Only the sampled labels are broadcast; the corpus isn't shuffled.

        Null ids and labels are ignored, and a duplicate id contributes only its minimum text.
        Identical texts are deduplicated and treated as toxic if their labels conflict. Without
        toxic examples, every text gets the same low score. Other columns are ignored.
        """
        spark = docs.sparkSession
        deobfuscator = Deobfuscator(fit_character_costs(docs))
        deobfuscator_bc = spark.sparkContext.broadcast(deobfuscator)
        deobfuscate_udf = make_text_udf(
            spark,
            lambda texts: deobfuscator_bc.value.restore(texts),
            "string",
            _TEXT_SLICE_BYTES,
        )
        sample = (
            binary_labels(labels, "toxic")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = save(
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .select(deobfuscate_udf("text").alias("text"), "label")
        )
        classifier = TermClassifier.fit(examples.rows, max_terms)
        examples.discard()
        return cls(deobfuscator, classifier)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its full content.

        Null and empty texts get the baseline score of a text with none of the classifier's terms.
        """
        model_bc = spark.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            return pa.array(model.classifier.chances(model.deobfuscator.restore(texts)))

        return make_text_udf(spark, predict_proba, "double", _TEXT_SLICE_BYTES)(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` scoring below ``threshold``, preserving duplicates and columns."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)
