"""The inverted index built from forum posts, and the classifier that uses it to label messages."""
