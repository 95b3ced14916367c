"""The click ranker and the two-tower retriever: training, storage and scoring."""
