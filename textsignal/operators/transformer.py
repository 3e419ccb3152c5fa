"""Scoring with a saved transformer classifier and a low-rank adapter.

A bundle is a folder holding the tokenizer files and a LoRA adapter for a
base sequence-classification model.  Each Python worker loads the
tokenizer, the base model and the adapter once (through the model cache of
:mod:`textsignal.operators.inference`), switches to evaluation mode, and
scores Arrow batches in chunks of texts of similar length, padded per chunk
and truncated to ``max_length`` tokens.  A GPU is used when the task was
given one or CUDA is visible.

The backend needs ``torch``, ``transformers`` and ``peft`` on the workers.
They are imported when the model is built, so a missing library or an
unreadable bundle fails the job at load time, as any model that cannot be
built does; rows are never silently defaulted for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from textsignal.operators.inference import ModelSpec

BASE_MODEL = "google-bert/bert-base-uncased"


@dataclass(frozen=True)
class TransformerBundle:
    """Where a classifier bundle lives and how to run it."""

    folder: str
    base_model: str = BASE_MODEL
    num_labels: int = 2
    max_length: int = 512


def _device(torch):
    try:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        if ctx is not None and "gpu" in ctx.resources():
            addresses = ctx.resources()["gpu"].addresses
            if addresses:
                return torch.device(f"cuda:{addresses[0]}")
    except Exception:
        pass
    return torch.device("cuda" if torch.cuda.is_available() else "cpu")


class TransformerClassifier:
    """Base model plus adapter; ``predict_logits`` returns ``[n, num_labels]``."""

    def __init__(self, bundle: TransformerBundle):
        try:
            import torch
            from peft import PeftModel
            from transformers import AutoModelForSequenceClassification, AutoTokenizer
        except ImportError as exc:
            raise ImportError(
                "the transformer backend needs torch, transformers and peft on every worker"
            ) from exc
        self._torch = torch
        self.bundle = bundle
        self.device = _device(torch)
        self.tokenizer = AutoTokenizer.from_pretrained(bundle.folder)
        base = AutoModelForSequenceClassification.from_pretrained(
            bundle.base_model, num_labels=bundle.num_labels
        )
        self.model = PeftModel.from_pretrained(base, bundle.folder).to(self.device).eval()

    def predict_logits(self, texts: list[str]) -> np.ndarray:
        torch = self._torch
        enc = self.tokenizer(
            texts, truncation=True, padding=True, max_length=self.bundle.max_length, return_tensors="pt"
        )
        enc = {k: v.to(self.device) for k, v in enc.items()}
        with torch.no_grad():
            logits = self.model(**enc).logits
        return logits.float().cpu().numpy()


def _build(bundle: TransformerBundle) -> TransformerClassifier:
    return TransformerClassifier(bundle)


def bundle_spec(
    bundle: TransformerBundle,
    *,
    batch_size: int = 32,
    positive_label: str = "DISASTER",
    negative_label: str = "NOT_DISASTER",
    threshold: float = 0.8,
) -> ModelSpec:
    """A model spec that loads ``bundle`` on each worker."""
    import functools

    return ModelSpec(
        key=f"transformer:{bundle.folder}:{bundle.base_model}:{bundle.max_length}",
        factory=functools.partial(_build, bundle),
        batch_size=batch_size,
        positive_label=positive_label,
        negative_label=negative_label,
        threshold=threshold,
    )
