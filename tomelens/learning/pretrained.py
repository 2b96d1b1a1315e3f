"""Pretrained zero-shot classifier loaders for ``PretrainedTopicModel``. They run on the executors."""

from tomelens.learning.topic_models import Classifier


def load_transformer(model: str) -> Classifier:
    """Load an entailment model by name or directory. Requires the optional ``transformers`` package on the executors."""
    import transformers

    pipeline = transformers.pipeline("zero-shot-classification", model=model)

    def classify(titles: list[str], labels: list[str]) -> list[list[float]]:
        results = pipeline(titles, candidate_labels=labels)
        return [
            [result["scores"][result["labels"].index(label)] for label in labels]
            for result in results
        ]

    return classify
