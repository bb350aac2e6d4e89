"""External report sharing: name tokenization, the obfuscation map and leak checks."""
