"""Models trained on valid ratings: biases, latent factors, embeddings, segments and rankers."""
