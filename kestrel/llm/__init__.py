"""Jobs that prepare text for training language models: filtering, de-duplication,
decontamination, tokenisation and formatting of document and conversation tables."""
