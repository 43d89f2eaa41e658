"""Sign language recognition from hand landmarks: clips, sliding windows, classifiers and phrases."""
