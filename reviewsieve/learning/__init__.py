"""Machine learning on review text: rating prediction, offensiveness detection and word list suggestions."""
