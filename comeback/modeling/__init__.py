"""Feature selection, data splits, gradient-boosted trees and model evaluation."""
