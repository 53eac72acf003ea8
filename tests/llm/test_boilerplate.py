"""Lines of web pages and clean lines in four languages, made up for the test."""

import pytest

from clickscope.llm import quality

CLEAN = {
    "en": "The ferry leaves the harbour at nine and reaches the island before noon.\nShe sold 300 loaves, and read the rights of tenants aloud.",
    "de": "Die Fähre verlässt den Hafen um neun und erreicht die Insel vor Mittag.\nAlle Rechte der Mieter wurden laut vorgelesen.",
    "es": "El barco sale del puerto a las nueve y llega a la isla antes del mediodía.\nLeyó en voz alta todos los derechos de los vecinos.",
    "fr": "Le bateau quitte le port à neuf heures et arrive sur l'île avant midi.\nElle a lu à voix haute tous les droits des voisins.",
}
PAGE = {
    "en": ["All rights reserved.", "Please accept all cookies.", "Home\nOur products\nContact us"],
    "de": ["Alle Rechte vorbehalten.", "Jetzt Newsletter abonnieren!", "Startseite\nUnsere Produkte\nKontakt"],
    "es": ["Todos los derechos reservados.", "Saltar al contenido", "Inicio\nNuestros productos\nContacto"],
    "fr": ["Tous droits réservés.", "Accepter tous les cookies", "Accueil\nNos produits\nContact"],
}


@pytest.mark.parametrize("lang", CLEAN)
def test_boilerplate_goes_and_clean_lines_stay(spark, lang):
    clean = CLEAN[lang]
    texts = [clean, *[f"{line}\n{clean}" for line in PAGE[lang]], f"{clean}\n© 2026 Hafen S. A.", f"{clean}\n\n{PAGE[lang][2]}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.kept_text for r in quality.judged(rows).collect()} == {clean}


def test_short_lines_that_are_no_menu_stay(spark):
    texts = ["Eggs,\nmilk,\nflour.", "Chapter one\nThe harbour\nShe came back at nine.", "One line\nAnother line", "\"Go!\"\n(He went.)\nShe stayed."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.kept_text for r in quality.judged(rows).orderBy("doc.doc_id").collect()] == texts
