"""Machine learning models trained on registry data and user selections."""
