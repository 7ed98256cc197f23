"""The five learners and the fitted classifiers they produce."""

from tepalkit.models.bayes import GaussianBayes, MultinomialBayes
from tepalkit.models.classifier import Classifier
from tepalkit.models.learner import Learner
from tepalkit.models.logistic import Logistic
from tepalkit.models.perceptron import Perceptron
from tepalkit.models.trees import DecisionTree, RandomForest

LOGREG = Logistic()
TREE = DecisionTree()
FOREST = RandomForest()
BAYES = MultinomialBayes()
PERCEPTRON = Perceptron()
GAUSSIAN_BAYES = GaussianBayes()

# Learners included in a comparison study.
LEARNERS: dict[str, Learner] = {
    learner.name: learner for learner in (LOGREG, TREE, FOREST, BAYES, PERCEPTRON)
}

__all__ = [
    "BAYES",
    "FOREST",
    "GAUSSIAN_BAYES",
    "LEARNERS",
    "LOGREG",
    "PERCEPTRON",
    "TREE",
    "Classifier",
    "Learner",
]
