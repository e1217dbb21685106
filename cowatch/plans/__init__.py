"""Query plan helpers for balanced jobs: checkpoints, size-checked broadcasts, tiling and sorting."""
