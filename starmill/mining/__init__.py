"""Data mining: market basket analysis and customer identity resolution."""
