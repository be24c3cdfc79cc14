"""Extract the main text of web pages by labelling text blocks with a conditional random field."""
