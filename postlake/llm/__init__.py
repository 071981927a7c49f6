"""Steps that turn a corpus of documents into training data: filtering, de-duplication, tokens and packing."""
