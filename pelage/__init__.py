"""pelage: Spark-native data work around an image classifier.

The library turns the life cycle of a small cat/dog photo classifier into
DataFrame jobs: folder listings become labelled and unlabelled manifests,
splits and batches are exact and repeatable from a seed, images are decoded
and preprocessed in Arrow batches, a caller-supplied backbone turns tensors
into features, a small three-layer head is trained data-parallel and scored
at scale, runs are evaluated from their logged logits and history, and
predictions are exported as checked ``id,label`` files.

Operators live in :mod:`pelage.operators` (DataFrame in, DataFrame out),
readers and declared schemas in :mod:`pelage.sources`, column expressions and
small numeric kernels in :mod:`pelage.functions`, ready-to-run jobs over a
folder of tables in :mod:`pelage.plans`, and incremental jobs in
:mod:`pelage.streaming`.
"""

__version__ = "0.1.0"
