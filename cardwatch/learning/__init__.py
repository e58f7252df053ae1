"""Machine learning models trained on transactions.

Each model is saved as a set of warehouse tables that are committed atomically. Scoring uses native column
expressions, so it requires neither Python workers nor the training session.
"""
